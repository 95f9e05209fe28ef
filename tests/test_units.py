"""Hand-worked cases for boundaries the regular tables rarely reach.

All rows here are built by the tests themselves; payload bodies are made up
for the test and deliberately include malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aqilake import schemas
from aqilake.functions import aqi_category, aqi_label, round_aqi
from aqilake.operators import alerts, daily, features, ingest, merge, models, quality, reports
from aqilake.sources import current_records, parse_historical_payloads

UTC = dt.timezone.utc


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def naive(value: dt.datetime) -> dt.datetime:
    return value.astimezone(UTC).replace(tzinfo=None)


# -- scalar functions ---------------------------------------------------------------------


def _after(state, transitions):
    """The alert state after a step that is logged."""
    changed = alerts.state_changes(state, transitions).withColumn("logged_at", F.current_timestamp())
    return alerts.latest_alert_state(state, changed)


def test_category_and_label_bands(spark):
    values = [-1, 0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, None]
    df = spark.createDataFrame([(v,) for v in values], "aqi int")
    rows = df.select("aqi", aqi_category("aqi").alias("c"), aqi_label("aqi").alias("l")).collect()
    got = {r["aqi"]: (r["c"], r["l"]) for r in rows}
    assert got[-1] == ("Hazardous", "Good")
    assert got[0] == got[50] == ("Good", "Good")
    assert got[51] == got[100] == ("Moderate", "Moderate")
    assert got[101] == got[150] == ("Unhealthy for Sensitive Groups",) * 2
    assert got[151] == got[200] == ("Unhealthy", "Unhealthy")
    assert got[201] == got[300] == ("Very Unhealthy", "Very Unhealthy")
    assert got[301] == ("Hazardous", "Very Unhealthy")
    assert got[None] == (None, None)


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(10.5,), (11.5,), (5.5,), (-0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round_aqi("x")).collect()] == [10, 12, 6, 0, None]


# -- current feed ---------------------------------------------------------------------------

def _record(date, hour, name, aqi, category=None):
    rec = {"DateObserved": date, "HourObserved": hour, "ParameterName": name, "AQI": aqi,
           "Category": {"Number": 1, "Name": category} if category else None}
    return rec


def _payloads(spark, bodies):
    rows = [(i + 1, loc, ts(2026, 6, 11, 1), body) for i, (loc, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.CURRENT_PAYLOADS)


def test_current_records_normalise_and_insert(spark):
    # Made-up feed bodies, including malformed ones.
    first = [
        _record("2025-12-10 ", 14, "PM2.5", 42, "Good"),
        _record("2025-12-10 ", 14, "PM2.5", 99),
        _record("2025-12-10", "07", "O3", 18),
        _record("2025-12-10", 0, "O3", -1),
        _record("2025-12-10", 24, "O3", 20),
        _record("2025-02-30", 1, "O3", 20),
        _record(None, 1, "O3", 20),
        _record("2025-12-10", 15, "O3", None),
        _record("2025-12-10", 16.9, "o3", "31"),
        _record("2025-12-10", True, "O3", 5),
    ]
    bodies = [
        (7, json.dumps(first)),
        (7, json.dumps(_record("2025-12-9", 3, "PM10", 11))),
        (7, "<html>502 Bad Gateway</html>"),
        (7, ""),
        (7, "null"),
        (7, "[]"),
        (7, '{"WebServiceError": [{"Message": "bad key"}]}'),
        (7, '[{"DateObserved": "2025-12-10"'),
    ]
    payloads = _payloads(spark, bodies)
    records = current_records(payloads)
    assert records.count() == len(first) + 2  # list items, one object, one error object
    norm = ingest.normalize_current(records)
    got = {(r["payload_id"], r["record_index"]): r for r in norm.collect()}
    assert got[(1, 0)]["timestamp_utc"] == naive(ts(2025, 12, 10, 14))
    assert got[(1, 0)]["category"] == "Good"
    assert got[(1, 2)]["timestamp_utc"] == naive(ts(2025, 12, 10, 7))
    assert got[(1, 3)]["aqi"] == -1
    assert (1, 4) not in got and (1, 5) not in got and (1, 6) not in got and (1, 9) not in got
    assert got[(1, 7)]["aqi"] is None
    assert got[(1, 8)]["timestamp_utc"] == naive(ts(2025, 12, 10, 16)) and got[(1, 8)]["aqi"] == 31
    assert got[(1, 8)]["pollutant"] == "o3"
    assert got[(2, 0)]["timestamp_utc"] == naive(ts(2025, 12, 9, 3))

    empty = spark.createDataFrame([], schemas.OBSERVATIONS)
    inserted = ingest.insert_observations(empty, norm, bound_by_time=False)
    keys = {(r["payload_id"], r["record_index"]) for r in inserted.collect()}
    assert (1, 0) in keys and (1, 1) not in keys  # the duplicate hour keeps the first value
    assert (1, 7) not in keys  # null index rejected


def test_pollutant_allow_list_is_case_insensitive(spark):
    # Made-up feed bodies.
    recs = [_record("2025-12-10", 1, n, 5) for n in ["o3", "PM2.5", "pm10", None, "O3 "]]
    records = current_records(_payloads(spark, [(1, json.dumps(recs))]))
    kept = ingest.filter_pollutants(records, ["PM2.5", "O3"]).select("record_index").collect()
    assert sorted(r[0] for r in kept) == [0, 1]
    assert ingest.filter_pollutants(records, []).count() == 5
    assert ingest.filter_pollutants(records, None).count() == 5


def test_repeated_payload_counts_once(spark):
    # A made-up payload landed twice.
    body = json.dumps([_record("2025-12-10", 1, None, 5)])
    rows = [(1, 3, ts(2026, 6, 11, 1), body), (1, 3, ts(2026, 6, 11, 1), body)]
    payloads = spark.createDataFrame(rows, schemas.CURRENT_PAYLOADS)
    norm = ingest.normalize_current(current_records(payloads))
    empty = spark.createDataFrame([], schemas.OBSERVATIONS)
    assert ingest.insert_observations(empty, norm, bound_by_time=False).count() == 1


# -- historical feed ------------------------------------------------------------------------

def test_historical_records(spark):
    data = [
        {"parameter_code": "88101", "parameter": "PM2.5 - Local", "sample_duration_code": "1", "aqi": 10,
         "date_local": "2025-12-24"},
        {"parameter_code": "88101", "parameter": "PM2.5 - Local", "sample_duration_code": "X", "aqi": 75,
         "date_local": "2025-12-24"},
        {"parameter_code": "88101", "parameter": "PM2.5 - Local", "sample_duration_code": "X", "aqi": 80,
         "date_local": "2025-12-24"},
        {"parameter_code": "42101", "parameter": "Carbon monoxide", "sample_duration_code": "X", "aqi": 5,
         "date_local": "2025-12-24"},
        {"parameter_code": "44201", "parameter": "Ozone", "sample_duration_code": "X", "aqi": None,
         "date_local": "2025-12-24"},
        {"parameter_code": "44201", "parameter": "Ozone", "sample_duration_code": "X", "aqi": 40,
         "date_local": "2025-02-30"},
    ]
    # Made-up envelopes, one of them failed and one truncated.
    rows = [(1, 4, "88101", "20251224", json.dumps({"Header": [{"status": "Success"}], "Data": data})),
            (2, 4, "88101", "20251224", json.dumps({"Header": [{"status": "Failed"}]})),
            (3, 4, "88101", "20251224", '{"Header": [], "Data": [{"aqi": 3')]
    hp = spark.createDataFrame(rows, schemas.HISTORICAL_PAYLOADS)
    parsed = parse_historical_payloads(hp)
    assert parsed.count() == len(data)
    norm = ingest.normalize_historical(parsed).orderBy("record_index").collect()
    assert [(r["pollutant"], r["aqi"], r["category"]) for r in norm] == [
        ("PM2.5", 75, "Moderate"), ("Carbon monoxide", 5, "Good")]
    assert norm[0]["timestamp_utc"] == naive(ts(2025, 12, 24))


# -- daily table ----------------------------------------------------------------------------

def _obs(spark, rows):
    full = [(i + 1, loc, t, aqi, None, pol, None) for i, (loc, t, aqi, pol) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.OBSERVATIONS)


@pytest.mark.parametrize("as_of,align,expected", [
    (ts(2025, 12, 11, 12), False, (120, 65.0, 30)),
    (ts(2025, 12, 12, 12), False, (45, 45.0, 45)),
    (ts(2025, 12, 12, 12), True, (120, 65.0, 30)),
])
def test_recent_rollup_cutoff(spark, as_of, align, expected):
    obs = _obs(spark, [(1, ts(2025, 12, 10, 1), 120, "PM2.5"), (1, ts(2025, 12, 10, 1), 30, "O3"),
                       (1, ts(2025, 12, 10, 23), 45, "PM2.5")])
    fresh = daily.daily_aggregates(daily.recent_observations(obs, as_of, 2, align)).collect()
    assert [(r["max_aqi"], r["mean_aqi"], r["min_aqi"]) for r in fresh] == [expected]


def test_upsert_replaces_estimate_and_clears_flag(spark):
    stored = spark.createDataFrame([(1, dt.date(2025, 12, 10), 1, 1.0, 1, True),
                                    (1, dt.date(2025, 12, 9), 5, 5.0, 5, None)], schemas.DAILY_AGGREGATES)
    fresh = spark.createDataFrame([(1, dt.date(2025, 12, 10), 120, 65.0, 30)],
                                  "location_id long, date date, max_aqi int, mean_aqi double, min_aqi int")
    merged = {r["date"]: r for r in daily.upsert_daily(stored, fresh).collect()}
    assert merged[dt.date(2025, 12, 10)]["max_aqi"] == 120
    assert merged[dt.date(2025, 12, 10)]["is_interpolated"] is False
    assert merged[dt.date(2025, 12, 9)]["is_interpolated"] is False
    again = daily.upsert_daily(daily.upsert_daily(stored, fresh), fresh)
    assert sorted(again.collect()) == sorted(daily.upsert_daily(stored, fresh).collect())


def test_rollup_keeps_first_arrival_and_all_null_pollutants(spark):
    obs = _obs(spark, [(1, ts(2026, 1, 1, 5), 10, "O3"), (1, ts(2026, 1, 1, 5), 90, "O3"),
                       (1, ts(2026, 1, 1, 6), 40, None), (1, ts(2026, 1, 1, 6), 50, None)])
    row = daily.daily_aggregates(obs).collect()[0]
    assert (row["max_aqi"], row["mean_aqi"], row["min_aqi"]) == (50, pytest.approx(100 / 3), 10)
    assert ingest.dedupe_observations(obs).count() == 3


# -- gaps and interpolation -----------------------------------------------------------------

def _daily(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_AGGREGATES)


# -- features and models --------------------------------------------------------------------

def _series(spark, values, start=dt.date(2026, 1, 1), step=1, loc=1):
    rows = [(loc, start + dt.timedelta(days=i * step), v, float(v), v, False) for i, v in enumerate(values)]
    return _daily(spark, rows)


def test_training_and_serving_rows(spark):
    daily_rows = _series(spark, [10, 20, 30, 40, 50, 60, 70, 80], step=2)
    train = features.training_features(daily_rows).collect()
    assert len(train) == 1
    r = train[0]
    assert (r["lag1"], r["lag2"], r["lag3"], r["roll3"], r["roll7"], r["target"]) == (60, 50, 40, 60, 40, 80)
    serve = features.serving_features(daily_rows).collect()[0]
    assert (serve["lag1"], serve["lag2"], serve["lag3"], serve["roll3"], serve["roll7"]) == (70, 60, 50, 70, 50)
    split = features.train_test_split(features.training_features(daily_rows))
    assert models.baseline_mae(split.filter("in_test"), "lag1").first()["mae"] == 20
    assert models.baseline_mae(split.filter("in_test"), "max_aqi").first()["mae"] == 10
    mean = models.fit_baseline(daily.real_days(daily_rows), "mean")
    assert mean.transform(spark.createDataFrame([(1, 0), (2, 0)], "location_id long, max_aqi int")).orderBy(
        "location_id").select("prediction").collect() == [(45.0,), (None,)]
    with pytest.raises(ValueError):
        models.fit_baseline(daily.real_days(daily_rows), "median")


def test_serving_keeps_short_series(spark):
    serve = features.serving_features(_series(spark, [5, 7, 9])).collect()[0]
    assert serve["roll7"] is None and serve["roll3"] == 7.0 and serve["max_aqi"] == 9.0


@pytest.mark.parametrize("n,train,test", [(19, 19, 19), (20, 16, 4)])
def test_split_sizes(spark, n, train, test):
    frame = spark.createDataFrame([(1 + i // 7, dt.date(2026, 1, 1) + dt.timedelta(days=i)) for i in range(n)],
                                  "location_id long, date date")
    split = features.train_test_split(frame).collect()
    assert sum(r["in_train"] for r in split) == train
    assert sum(r["in_test"] for r in split) == test
    if n >= 20:
        last = max(split, key=lambda r: (r["location_id"], r["date"]))
        assert last["in_test"] and not last["in_train"]


def test_forest_learns_a_signal_and_survives_save(spark, tmp_path):
    # A learnable made-up series: a three-day cycle, so tomorrow equals the value
    # three days back (lag2 of tomorrow's row) while lag1 is always off by a phase.
    rows = []
    cycle = [20, 80, 50]
    for loc in range(1, 9):
        values = [cycle[(i + loc) % 3] + loc % 3 for i in range(60)]
        rows += [(loc, dt.date(2026, 1, 1) + dt.timedelta(days=i), v, float(v), v, False)
                 for i, v in enumerate(values)]
    frame = features.training_features(_daily(spark, rows))
    split = features.train_test_split(frame)
    model = models.train_forest(split.filter("in_train"), num_trees=20, seed=42, max_depth=6)
    keyed = ["location_id", "date", "prediction"]
    preds = sorted(model.transform(split.filter("in_test")).select(*keyed).collect())
    lo, hi = split.filter("in_train").agg(F.min("target"), F.max("target")).first()
    assert all(lo <= p["prediction"] <= hi for p in preds)
    path = str(tmp_path / "forest")
    models.save_model(model, path)
    again = sorted(models.load_model(path).transform(split.filter("in_test")).select(*keyed).collect())
    assert again == preds
    scores = {r["model"]: r["mae"] for r in models.compare_models(model, split.filter("in_test")).collect()}
    assert scores["random_forest"] < scores["baseline_lag1"]
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(str(tmp_path / "missing"))


def test_training_tasks_stay_small_as_the_table_grows(spark):
    rows = [(loc, dt.date(2026, 1, 1) + dt.timedelta(days=i), (7 * i + loc) % 90, 1.0, 1, False) for loc in range(1, 41) for i in range(57)]
    frame = features.training_features(_daily(spark, rows))
    assert frame.count() == 2000
    spread = models.spread_for_training(frame, rows_per_task=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert spread.rdd.getNumPartitions() == 20 and max(sizes) < 200
    assert sorted(spread.collect()) == sorted(frame.collect())
    assert models.spread_for_training(frame).rdd.getNumPartitions() == max(
        spark.sparkContext.defaultParallelism, frame.rdd.getNumPartitions())


def test_training_tasks_hold_about_100_000_rows_by_default(spark):
    rows = spark.range(1_000_000).select(F.col("id").alias("location_id"), F.lit(dt.date(2026, 1, 1)).alias("date"))
    sizes = [r["count"] for r in models.spread_for_training(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1_000_000 and max(sizes) < 110_000


# -- alerts ---------------------------------------------------------------------------------

SERIES = [90, 100, 130, 99, 99, 101]


def _forecasts(spark, values, loc=1, model="random_forest_v1"):
    rows = [(loc, dt.date(2026, 3, 1) + dt.timedelta(days=i), v, model, ts(2026, 2, 28 + 0, 0) + dt.timedelta(days=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.FORECASTS)


def test_alert_history_events(spark):
    hist = alerts.alert_history(_forecasts(spark, SERIES)).orderBy("target_date").collect()
    assert [r["event"] for r in hist] == ["none", "alert", "none", "all_clear", "none", "alert"]
    started = [r["alert_started_at"] for r in hist]
    assert started[0] is None and started[3] is None and started[4] is None
    assert started[1] == started[2] == naive(ts(2026, 3, 1))
    assert started[5] == naive(ts(2026, 3, 5))


def test_alert_steps_match_history(spark):
    state = spark.createDataFrame([], schemas.ALERT_STATE)
    events = []
    for i, v in enumerate(SERIES):
        run_at = ts(2026, 3, 1 + i, 6)
        current = spark.createDataFrame([(1, dt.date(2026, 3, 2 + i), v)],
                                        "location_id long, target_date date, forecast_aqi int")
        step = alerts.alert_transitions(current, state, run_at).collect()[0]
        events.append((step["event"], step["alert_started_at"]))
        state = spark.createDataFrame(
            _after(state, alerts.alert_transitions(current, state, run_at)).collect(),
            schemas.ALERT_STATE)
    assert [e[0] for e in events] == ["none", "alert", "none", "all_clear", "none", "alert"]
    assert events[2][1] == naive(ts(2026, 3, 2, 6))
    assert events[5][1] == naive(ts(2026, 3, 6, 6))


def test_missing_start_time_is_filled(spark):
    state = spark.createDataFrame([(1, True, None, 120), (2, False, None, 5)], schemas.ALERT_STATE)
    current = spark.createDataFrame([(1, dt.date(2026, 3, 2), 150)], "location_id long, target_date date, forecast_aqi int")
    step = alerts.alert_transitions(current, state, ts(2026, 3, 1, 12)).collect()[0]
    assert step["event"] == "none" and step["alert_started_at"] == naive(ts(2026, 3, 1, 12))
    after = {r["location_id"]: r for r in _after(
        state, alerts.alert_transitions(current, state, ts(2026, 3, 1, 12))).collect()}
    assert after[2]["in_alert"] is False and after[2]["last_forecast_aqi"] == 5


def test_outbox_is_keyed(spark):
    locs = spark.createDataFrame([(1, "Springfield", None, None)], schemas.LOCATIONS)
    current = spark.createDataFrame([(1, dt.date(2026, 3, 2), 150)], "location_id long, target_date date, forecast_aqi int")
    trans = alerts.alert_transitions(current, spark.createDataFrame([], schemas.ALERT_STATE), ts(2026, 3, 1, 12))
    msgs = alerts.alert_messages(trans, locs, ts(2026, 3, 1, 12))
    row = msgs.collect()[0]
    assert "Springfield" in row["body"] and "150" in row["body"] and "2026-03-02" in row["body"] and "100" in row["body"]
    assert alerts.new_messages(msgs, msgs).count() == 0


# -- reports and merges ---------------------------------------------------------------------

def test_latest_ties_and_cards(spark):
    locs = spark.createDataFrame([(1, "Springfield", None, None)], schemas.LOCATIONS)
    fc = spark.createDataFrame([
        (1, dt.date(2026, 3, 2), 120, "random_forest_v1", ts(2026, 3, 1)),
        (1, dt.date(2026, 3, 2), 80, "persistence", ts(2026, 3, 1)),
        (1, dt.date(2026, 3, 1), 60, "persistence", ts(2026, 2, 28)),
    ], schemas.FORECASTS)
    assert reports.latest_forecasts(fc, locs).count() == 2
    card = reports.forecast_cards(fc, locs).collect()
    assert len(card) == 1 and card[0]["model_name"] == "random_forest_v1" and card[0]["is_alert"]


def test_forecast_rewrite_keeps_created_at(spark):
    stored = spark.createDataFrame([(1, dt.date(2026, 3, 2), 50, "persistence", ts(2026, 2, 20)),
                                    (1, dt.date(2026, 3, 2), 10, None, ts(2026, 2, 20)),
                                    (1, dt.date(2026, 3, 2), 10, None, ts(2026, 2, 20))], schemas.FORECASTS)
    new = spark.createDataFrame([(1, dt.date(2026, 3, 2), 70, "persistence"), (2, dt.date(2026, 3, 2), 30, "persistence")],
                                "location_id long, target_date date, forecast_aqi int, model_name string")
    out = merge.upsert_forecasts(stored, new, ts(2026, 3, 1, 12))
    rows = sorted(out.collect(), key=lambda r: (r["location_id"], r["model_name"] or ""))
    assert len(rows) == 4
    kept = [r for r in rows if r["model_name"] == "persistence" and r["location_id"] == 1][0]
    assert kept["forecast_aqi"] == 70 and kept["created_at"] == naive(ts(2026, 2, 20))
    added = [r for r in rows if r["location_id"] == 2][0]
    assert added["created_at"] == naive(ts(2026, 3, 1, 12))
    again = merge.upsert_forecasts(out, new, ts(2026, 3, 5))
    assert sorted(again.collect()) == sorted(out.collect())


@pytest.mark.parametrize("days_old,age,stale", [(2, 48, False), (3, 72, True)])
def test_staleness(spark, days_old, age, stale):
    d = _daily(spark, [(1, dt.date(2026, 6, 14) - dt.timedelta(days=days_old), 5, 5.0, 5, False)])
    row = reports.staleness(d, ts(2026, 6, 14, 12)).collect()[0]
    assert (row["age_hours"], row["is_stale"]) == (age, stale)
    empty = reports.staleness(spark.createDataFrame([], schemas.DAILY_AGGREGATES), ts(2026, 6, 14, 12)).collect()[0]
    assert empty["newest_date"] is None and empty["is_stale"] is False


def test_history_window_days_back(spark):
    locs = spark.createDataFrame([(1, "Springfield", None, None)], schemas.LOCATIONS)
    d = _series(spark, list(range(30)))
    assert reports.history_window(d, locs, days_back=7).count() == 8


def test_missing_counts_skip_complete_locations(spark):
    locs = spark.createDataFrame([(1, "Full", None, None), (2, "Gappy", None, None)], schemas.LOCATIONS)
    start, end = dt.date(2026, 1, 1), dt.date(2026, 1, 5)
    d = _daily(spark, [(1, start + dt.timedelta(days=i), 1, 1.0, 1, False) for i in range(5)]
               + [(2, start, 1, 1.0, 1, True)])
    counts = quality.missing_day_counts(quality.missing_dates(d, locs, start, end)).collect()
    assert [(r["name"], r["missing_days"]) for r in counts] == [("Gappy", 4)]


def test_seed_locations_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "Springfield", 1.0, 2.0)], schemas.LOCATIONS)
    seeds = merge.seed_frame(spark, [(1, "Other", 0.0, 0.0), (2, "Shelbyville", 3.0, 4.0), (2, "Dup", 5.0, 6.0)])
    once = existing.unionByName(merge.new_locations(existing, seeds))
    rows = {r["id"]: r["name"] for r in once.collect()}
    assert rows == {1: "Springfield", 2: "Shelbyville"}
    assert merge.new_locations(once, seeds).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from aqilake.sources import read_table
    obs = read_table(spark, sf001, "observations")
    a = daily.daily_aggregates(obs)
    b = daily.daily_aggregates(obs.repartition(13, "id"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_coverage_pivot_for_named_locations(spark):
    locs = spark.createDataFrame([(1, "Full", None, None), (2, "Gappy", None, None)], schemas.LOCATIONS)
    start, end = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    d = _daily(spark, [(1, start + dt.timedelta(days=i), 1, 1.0, 1, False) for i in range(3)]
               + [(2, start, 1, 1.0, 1, True)])
    grid = quality.coverage_grid(d, locs, start, end)
    pivot = quality.coverage_pivot(grid, ["Full", "Gappy"]).collect()
    assert [(r["date"], r["Full"], r["Gappy"]) for r in pivot] == [
        (start, 1, 1), (start + dt.timedelta(days=1), 1, 0), (start + dt.timedelta(days=2), 1, 0)]


def test_chronological_split_uses_one_date_cutoff(spark):
    frame = spark.createDataFrame(
        [(loc, dt.date(2026, 1, 1) + dt.timedelta(days=i)) for loc in (1, 2) for i in range(10)],
        "location_id long, date date")
    split = features.train_test_split(frame, mode="chronological").collect()
    cut = max(r["date"] for r in split if r["in_train"])
    assert all(r["in_test"] for r in split if r["date"] > cut)
    assert sum(r["in_train"] for r in split) == 16
    with pytest.raises(ValueError):
        features.train_test_split(frame, mode="random")


def test_command_line_arguments():
    from aqilake.plans.cli import _parse_args
    args = _parse_args(["hourly-cycle", "--source", "/landing", "--warehouse", "/wh", "--model", "forest"])
    assert (args.job, args.source, args.warehouse, args.model) == ("hourly-cycle", "/landing", "/wh", "forest")
    with pytest.raises(SystemExit):
        _parse_args(["no-such-job", "--source", "/landing", "--warehouse", "/wh"])
