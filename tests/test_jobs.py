"""Jobs with writes: results, re-runs, restarts and the stream-equals-batch rule.

Landing folders for the streaming tests are built here from the regular
tables, split into several files so the streams run several micro-batches.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from aqilake import schemas
from aqilake.operators import alerts, daily, features, models
from aqilake.plans import cli, jobs, queries
from aqilake.plans.oracle import oracle_queries
from aqilake.session import require_shared
from aqilake.sources import Warehouse, read_table
from aqilake.streaming.alerts import run_alert_stream
from aqilake.streaming.daily import run_window_stream
from aqilake.streaming.ingest import ingest_batch, run_ingest_stream, stream_output

from compare import assert_same

STATEMENTS = oracle_queries()
INSERT_COLUMNS = ["payload_id", "record_index", "location_id", "timestamp_utc", "aqi", "category", "pollutant"]


def _store(spark, root, tmp_path, name="wh"):
    return Warehouse(spark, root, str(tmp_path / name))


def test_hourly_ingest_takes_each_payload_once(spark, tmp_path):
    # Made-up feed bodies; the second reading has no pollutant, so its key never counts as stored.
    landing = str(tmp_path / "landing")
    body = '[{"DateObserved": "2026-06-13 ", "HourObserved": 7, "ParameterName": "O3", "AQI": 40}, ' \
           '{"DateObserved": "2026-06-13 ", "HourObserved": 7, "AQI": 50}]'
    spark.createDataFrame([(1, "Testville", None, None)], schemas.TABLES["locations"]).write.parquet(
        f"{landing}/locations.parquet")

    def land(payload_id):
        rows = spark.createDataFrame([(payload_id, 1, body)], "payload_id bigint, location_id bigint, body string")
        rows.withColumn("fetched_at", F.lit("2026-06-13 07:05:00").cast("timestamp")).write.mode("append").parquet(
            f"{landing}/current_payloads.parquet")

    land(1)
    store = _store(spark, landing, tmp_path)
    # A pass that fails after its insert leaves rows, but no entry in the ledger.
    jobs.ingest_current_observations(store)
    for _ in range(3):
        assert jobs.ingest_new_payloads(store) and store.read("observations").count() == 2
    land(2)
    assert jobs.ingest_new_payloads(store).inserted.count() == 1
    assert store.read("observations").count() == 3


def test_ingest_report_adds_up(spark, sf001, tmp_path):
    report = jobs.ingest_current_observations(_store(spark, sf001, tmp_path)).report
    bad = report.filter(F.col("fetched") != F.col("inserted") + F.col("duplicates") + F.col("rejected"))
    assert bad.count() == 0
    assert_same(report, sf001, STATEMENTS["ingest_report"])


def _split_payloads(spark, root, folder, parts):
    payloads = read_table(spark, root, "current_payloads")
    bounds = payloads.agg(F.min("payload_id"), F.max("payload_id")).first()
    lo, hi = bounds
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = payloads.filter((F.col("payload_id") >= lo + i * step) & (F.col("payload_id") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        for f in files:
            target = os.path.join(landing, f"batch-{i:03d}-{f}")
            if not os.path.exists(target):
                os.link(os.path.join(path, f), target)


def test_stream_ingest_equals_batch_across_restart(spark, sf001, tmp_path):
    paths = _split_payloads(spark, sf001, str(tmp_path / "parts"), 4)
    landing = str(tmp_path / "landing")
    store = _store(spark, sf001, tmp_path)
    checkpoint = str(tmp_path / "ckpt")
    _land(paths, landing, 2)
    run_ingest_stream(store, landing, checkpoint, max_files_per_trigger=1)
    _land(paths, landing, 4)
    result = run_ingest_stream(store, landing, checkpoint, max_files_per_trigger=1)
    batch = queries.ingest_current_observations(spark, sf001)
    got = sorted(tuple(r) for r in result.inserted.select(*INSERT_COLUMNS).collect())
    want = sorted(tuple(r) for r in batch.select(*INSERT_COLUMNS).collect())
    assert got == want
    assert result.counts.agg(F.sum("rejected")).first()[0] > 0


def test_repeated_micro_batch_adds_nothing(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    payloads = read_table(spark, sf001, "current_payloads")
    for batch in ("x-1", "x-1", "x-2"):
        ingest_batch(store, payloads, batch)
        written = store.written("observations").select("id")
        assert written.distinct().count() == written.count() == stream_output(store).inserted.count()
    counts = stream_output(store).counts.groupBy("batch").agg(F.sum("inserted").alias("n")).collect()
    assert {r["batch"]: r["n"] for r in counts} == {"x-1": written.count(), "x-2": 0}


def test_files_out_of_order_give_the_batch_result(spark, sf001, tmp_path):
    paths = _split_payloads(spark, sf001, str(tmp_path / "parts"), 3)
    store = _store(spark, sf001, tmp_path)
    for path in reversed(paths):
        ingest_batch(store, spark.read.schema(schemas.CURRENT_PAYLOADS).parquet(path), path)
    batch = _store(spark, sf001, tmp_path, "batch")
    want = jobs.ingest_current_observations(batch).inserted.select(*INSERT_COLUMNS)
    assert sorted(map(str, stream_output(store).inserted.select(*INSERT_COLUMNS).collect())) == sorted(map(str, want.collect()))
    rolled_up = [sorted(map(str, daily.daily_aggregates(s.read("observations")).collect())) for s in (store, batch)]
    assert rolled_up[0] == rolled_up[1]


def test_stream_alerts_equal_replay_across_restart(spark, sf001, tmp_path):
    forecasts = read_table(spark, sf001, "forecasts")
    landing = str(tmp_path / "landing")
    cuts = ["2026-04-30", "2026-05-25"]
    parts = [forecasts.filter(F.col("target_date") < cuts[0]),
             forecasts.filter((F.col("target_date") >= cuts[0]) & (F.col("target_date") < cuts[1])),
             forecasts.filter(F.col("target_date") >= cuts[1])]
    store = _store(spark, sf001, tmp_path)
    checkpoint = str(tmp_path / "ckpt")
    output = str(tmp_path / "events")
    os.makedirs(landing)
    for i, part in enumerate(parts):
        staged = str(tmp_path / "parts" / f"part-{i}")
        part.coalesce(1).write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, f), os.path.join(landing, f"f{i}-{f}"))
        if i == 1:
            run_alert_stream(store, landing, checkpoint, output, max_files_per_trigger=1)
    result = run_alert_stream(store, landing, checkpoint, output, max_files_per_trigger=1).events
    replay = alerts.alert_history(forecasts).filter(F.col("event") != "none").select(
        "location_id", "target_date", "forecast_aqi", "event", "alert_started_at")
    assert sorted(result.collect()) == sorted(replay.collect())


def test_stream_alerts_queue_one_message_per_event(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    path = f"{sf001}/forecasts.parquet"
    for _ in range(2):  # the second run resumes and finds nothing new
        events = run_alert_stream(store, path).events
        keys = events.select("location_id", "target_date", "event")
        assert keys.count() > 0
        assert sorted(store.read("alert_outbox").select(*keys.columns).collect()) == sorted(keys.collect())


def _broken(rows, column, kind):
    return rows.withColumn(column, F.raise_error(F.lit("made up for the test")).cast(kind))


def test_failed_write_leaves_the_table_and_a_rerun_completes_it(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    rows = store.read("daily_aggregates")
    changed = rows.filter("date >= '2026-06-10'").withColumn("max_aqi", F.lit(-1))
    expected = sorted(rows.filter("date < '2026-06-10'").unionByName(changed).collect(), key=str)
    for first_write in (True, False):
        before = sorted(store.read("daily_aggregates").collect(), key=str)
        with pytest.raises(Exception, match="made up for the test"):
            store.replace_dates("daily_aggregates", _broken(changed, "min_aqi", "int"))
        assert sorted(store.read("daily_aggregates").collect(), key=str) == before, first_write
        assert sorted(store.replace_dates("daily_aggregates", changed).collect(), key=str) == expected


def test_failed_alert_step_keeps_every_alert(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    current = alerts.latest_model_forecasts(store.read("forecasts"))
    jobs.advance_alerts(store, current)
    before = sorted(jobs.alert_state(store).collect(), key=str)
    with pytest.raises(Exception, match="made up for the test"):
        jobs.advance_alerts(store, _broken(current, "forecast_aqi", "int"))
    assert sorted(jobs.alert_state(store).collect(), key=str) == before
    assert sorted(jobs.alert_state(_store(spark, sf001, tmp_path)).collect(), key=str) == before


def test_model_folder_follows_the_data(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    first = jobs.model_folder(store, "forest", seed=42)
    assert jobs.model_folder(_store(spark, sf001, tmp_path, "other"), "forest", seed=42) == first
    assert jobs.model_folder(store, "forest", seed=43) != first
    table = store.read("daily_aggregates")
    store.replace_dates("daily_aggregates", table.withColumn("max_aqi", F.col("max_aqi") + 1))
    assert jobs.model_folder(store, "forest", seed=42) != first


def test_cluster_refuses_local_scratch_folder():
    require_shared("file:/tmp/warehouse", "local[8]")
    require_shared("hdfs://store/warehouse", "yarn")
    for folder in ("file:/tmp/warehouse", "/tmp/warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_shared(folder, "yarn")


def test_refresh_is_idempotent_and_replaces_touched_dates(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    once = sorted(jobs.refresh_daily_aggregates(store).collect())
    twice = sorted(jobs.refresh_daily_aggregates(store).collect())
    assert once == twice
    assert_same(jobs.daily_table(store), sf001, STATEMENTS["refresh_daily_aggregates"])


def test_interpolation_job_adds_nothing_twice(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    first = jobs.backfill_interpolation(store)
    assert first.estimates.count() > 0
    second = jobs.backfill_interpolation(store)
    assert second.estimates.count() == 0
    assert second.table.count() == first.table.count()


def test_backfill_rebuilds_touched_days(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    result = jobs.backfill_historical_observations(store)
    touched = result.inserted.select("location_id", F.to_date("timestamp_utc").alias("date")).distinct()
    assert result.rebuilt.count() == touched.count()
    stored = store.read("daily_aggregates").join(result.rebuilt.select("location_id", "date"), ["location_id", "date"],
                                                 "left_semi")
    assert sorted(stored.collect()) == sorted(result.rebuilt.collect())
    assert jobs.backfill_historical_observations(store).inserted.filter(F.col("pollutant").isNotNull()).count() == 0


def test_forecast_and_alert_writes_outbox_then_state(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    run = jobs.forecast_and_alert(store)
    assert_same(run.transitions, sf001, STATEMENTS["forecast_and_alert"])
    events = run.transitions.filter(F.col("event") != "none").count()
    assert store.read("alert_outbox").count() == events
    assert jobs.alert_state(store).count() >= run.transitions.count()
    again = jobs.forecast_and_alert(store)
    assert again.transitions.filter(F.col("event") != "none").count() == 0
    assert store.read("alert_outbox").count() == events


def test_initialize_creates_missing_tables(spark, tmp_path):
    empty_source = str(tmp_path / "landing")
    os.makedirs(empty_source)
    store = _store(spark, empty_source, tmp_path)
    first = {r["table_name"]: (r["existed"], r["row_count"]) for r in jobs.initialize_tables(store).collect()}
    assert first == {n: (False, 0) for n in schemas.STORED_TABLES}
    second = {r["table_name"]: r["existed"] for r in jobs.initialize_tables(store).collect()}
    assert all(second.values())


def test_initialize_fills_missing_flags(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    out = {r["table_name"]: r for r in jobs.initialize_tables(store).collect()}
    assert all(r["existed"] for r in out.values())
    assert store.read("daily_aggregates").filter(F.col("is_interpolated").isNull()).count() == 0
    assert out["daily_aggregates"]["row_count"] == read_table(spark, sf001, "daily_aggregates").count()


def test_forecast_without_real_rows_writes_nothing(spark, tmp_path):
    empty_source = str(tmp_path / "landing")
    os.makedirs(empty_source)
    store = _store(spark, empty_source, tmp_path)
    run = jobs.forecast_and_alert(store)
    assert run.forecasts is None and run.transitions.count() == 0


def test_forest_model_must_exist(spark, sf001, tmp_path):
    from aqilake.operators import models
    with pytest.raises(models.ModelNotFoundError):
        models.load_model(str(tmp_path / "nothing-here"))


def test_forecast_job_without_a_saved_model_is_an_error(spark, sf001, tmp_path):
    with pytest.raises(models.ModelNotFoundError):
        cli.main(["forecast-and-alert", "--model", "forest", "--source", sf001, "--warehouse", str(tmp_path / "wh")])


def _window_rows(store):
    return sorted(store.read("daily_window").collect(), key=str)


def test_window_stream_keeps_its_result_over_batches_and_restarts(spark, sf001, tmp_path):
    whole = _store(spark, sf001, tmp_path, "whole")
    run_window_stream(whole, f"{sf001}/current_payloads.parquet")
    assert_same(whole.read("daily_window"), sf001, STATEMENTS["stream_daily_window"])
    paths = _split_payloads(spark, sf001, str(tmp_path / "parts"), 5)
    landing, store = str(tmp_path / "landing"), _store(spark, sf001, tmp_path)
    for upto in (2, 5):
        _land(paths, landing, upto)
        run_window_stream(store, landing, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert _window_rows(store) == _window_rows(whole)


def test_window_stream_judges_each_payload_by_its_own_time(spark, tmp_path):
    # Made-up feed bodies: readings of 10 June at 5 o'clock, whose day closes with 12 June.
    landing, source = str(tmp_path / "landing"), str(tmp_path / "source")
    spark.createDataFrame([(1, "Testville", None, None)], schemas.TABLES["locations"]).write.parquet(f"{source}/locations.parquet")
    store = _store(spark, source, tmp_path)

    def land(payload_id, fetched, aqi, day="2026-06-10", pollutant="O3"):
        body = f'[{{"DateObserved": "{day}", "HourObserved": 5, "ParameterName": "{pollutant}", "AQI": {aqi}}}]'
        rows = spark.createDataFrame([(payload_id, 1, body)], "payload_id bigint, location_id bigint, body string")
        rows.withColumn("fetched_at", F.lit(fetched).cast("timestamp")).coalesce(1).write.mode("append").parquet(landing)
        run_window_stream(store, landing, str(tmp_path / "ckpt"))
        return [(str(r["date"]), r["max_aqi"], r["mean_aqi"], r["min_aqi"]) for r in sorted(store.read("daily_window").collect())]

    assert land(2, "2026-06-10 06:00:00", 40) == [("2026-06-10", 40, 40.0, 40)]
    assert land(1, "2026-06-10 05:30:00", 60) == [("2026-06-10", 60, 60.0, 60)]  # the first payload, arriving second
    assert land(3, "2026-06-12 20:00:00", 10, "2026-06-12")[0] == ("2026-06-10", 60, 60.0, 60)
    assert land(4, "2026-06-12 23:59:59", 20, pollutant="NO2")[0] == ("2026-06-10", 60, 40.0, 20)  # just in time
    assert land(5, "2026-06-13 00:00:00", 500, pollutant="PM10")[0] == ("2026-06-10", 60, 40.0, 20)  # too late
    land(6, "2026-06-20 00:00:00", 1, "2026-06-20")
    state = spark.read.format("statestore").load(str(tmp_path / "ckpt"))
    assert [str(r["key"]["date"]) for r in state.collect()] == ["2026-06-20"]  # closed days are forgotten


def _is_json(text):
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def test_forecasts_of_several_horizons(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    result = jobs.forecast_horizons(store, str(tmp_path / "model"), num_trees=20)
    serving = {r["location_id"]: r["date"] for r in jobs.serving_rows(store).dropna(subset=features.FEATURES).collect()}
    rows = result.forecasts.collect()
    assert {(r["location_id"], r["horizon"], r["target_date"]) for r in rows} == {
        (k, h, date + dt.timedelta(days=h)) for k, date in serving.items() for h in (1, 2, 3)}
    low, high = daily.real_days(store.read("daily_aggregates")).agg(F.min("max_aqi"), F.max("max_aqi")).first()
    assert all(low <= r["forecast_aqi"] <= high for r in rows)
    for score in result.scores.collect():
        assert score["n_test"] > 0 and score["forest_mae"] < score["persistence_mae"]
    assert result.scores.count() == 3 and models.load_model(str(tmp_path / "model"))
    empty = _store(spark, str(tmp_path / "nothing"), tmp_path, "other")
    assert jobs.forecast_horizons(empty, str(tmp_path / "none")).forecasts.count() == 0


def test_replayed_months_know_only_earlier_days(spark, sf001, tmp_path):
    store = _store(spark, sf001, tmp_path)
    result = jobs.backtest_models(store, str(tmp_path / "candidate"), num_trees=5)
    found = {r["month"]: r.asDict() for r in result.months.collect()}

    days: dict[int, list] = {}
    for r in daily.real_days(store.read("daily_aggregates")).orderBy("date").collect():
        days.setdefault(r["location_id"], []).append((r["date"], r["max_aqi"]))
    misses: dict[dt.date, list] = {}
    for series in days.values():
        for at in range(6, len(series) - 1):
            (when, target), month = series[at + 1], series[at + 1][0].replace(day=1)
            before = [value for date, value in series if date < month and value is not None]
            if before and target is not None and None not in [value for _, value in series[at - 6 : at + 1]]:
                misses.setdefault(month, []).append((target - series[at][1], target - sum(before) / len(before)))
    assert found.keys() == misses.keys() and len(found) > 3
    for month, pairs in misses.items():
        assert found[month]["n_rows"] == len(pairs)
        for k, name in enumerate(("persistence", "mean")):
            assert found[month][f"{name}_mae"] == pytest.approx(sum(abs(p[k]) for p in pairs) / len(pairs))
            assert found[month][f"{name}_rmse"] == pytest.approx((sum(p[k] ** 2 for p in pairs) / len(pairs)) ** 0.5)
    assert result.accepted == models.model_exists(str(tmp_path / "candidate"))

    # Without its last month, the earlier months come out the same.
    last = max(found)
    cut = store.read("daily_aggregates").filter(F.col("date") < F.lit(last))
    cut.write.parquet(str(tmp_path / "cut" / "daily_aggregates.parquet"))
    shorter = jobs.backtest_models(_store(spark, str(tmp_path / "cut"), tmp_path, "shorter"), str(tmp_path / "other"), num_trees=5)
    again = {r["month"]: r.asDict() for r in shorter.months.collect()}
    assert again.keys() == found.keys() - {last}
    for month, row in again.items():
        assert row == pytest.approx(found[month]), month


def test_better_forest_is_saved_as_candidate(spark, tmp_path):
    # Made-up places where high and low days alternate: the forest can learn that, the baselines can't.
    days = [(place, dt.date(2026, 1, 1) + dt.timedelta(days=k), 150 if (k + place) % 2 else 20) for place in range(4) for k in range(75)]
    rows = spark.createDataFrame([(p, d, v, float(v), v, False) for p, d, v in days], schemas.DAILY_AGGREGATES)
    rows.write.parquet(str(tmp_path / "source" / "daily_aggregates.parquet"))
    store = _store(spark, str(tmp_path / "source"), tmp_path)
    result = jobs.backtest_models(store, str(tmp_path / "candidate"), num_trees=5)
    assert result.accepted and models.load_model(str(tmp_path / "candidate"))
    empty = _store(spark, str(tmp_path / "nothing"), tmp_path, "empty")
    nothing = jobs.backtest_models(empty, str(tmp_path / "none"))
    assert nothing.months.count() == 0 and not nothing.accepted and not models.model_exists(str(tmp_path / "none"))


def test_merged_locations_leave_no_row_on_a_replaced_id(spark, odd, tmp_path):
    store = _store(spark, odd, tmp_path)
    # Made-up second seeding of every place, so that each table has rows to fold.
    again = store.read("locations").withColumn("id", F.col("id") + 1000).withColumn("name", F.upper(F.concat(F.lit(" "), "name")))
    store.append("locations", again)
    for name in ("daily_aggregates", "forecasts"):
        rows = store.read(name)
        store.replace_dates(name, store.stage(rows.unionByName(rows.withColumn("location_id", F.col("location_id") + 1000))))
    store.append("observations", store.read("observations").withColumns({"id": F.col("id") + 10**9, "location_id": F.col("location_id") + 1000}))
    result = jobs.merge_duplicate_locations(store)
    gone = result.replaced.select(F.col("replaced_id").alias("location_id"))
    assert gone.count() >= again.count()
    for name in ("observations", "daily_aggregates", "forecasts", "alert_state", "location_counties"):
        merged = result.store.read(name)
        assert merged.count() > 0 and merged.join(gone, "location_id", "left_semi").count() == 0, name
    assert_same(result.store.read("daily_aggregates"), odd, STATEMENTS["merge_duplicate_locations"])
    twice = jobs.merge_duplicate_locations(Warehouse(spark, None, result.store.folder))
    assert twice.replaced.count() == 0
    for name in ("observations", "daily_aggregates", "forecasts", "alert_state"):
        assert sorted(map(str, twice.store.read(name).collect())) == sorted(map(str, result.store.read(name).collect())), name


def test_reading_times_count_unknown_zones(spark, odd, tmp_path):
    result = jobs.correct_reading_times(_store(spark, odd, tmp_path))
    assert result.without_zone >= result.readings.filter("not corrected").count() > 0
