"""Properties over the regular tables, and brute-force checks of queries that
have no SQL statement of their result."""

from __future__ import annotations

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from aqilake.operators import daily, features, models
from aqilake.plans import jobs, queries
from aqilake.plans.oracle import oracle_queries
from aqilake.sources import Warehouse, read_table

from compare import normalize, sql_rows

STATEMENTS = oracle_queries()


def test_alerts_and_all_clears_alternate(spark, sf001):
    events = queries.alert_history(spark, sf001).filter("event != 'none'").select(
        "location_id", "target_date", "event").collect()
    by_loc: dict[int, list] = {}
    for r in sorted(events, key=lambda r: (r["location_id"], r["target_date"])):
        by_loc.setdefault(r["location_id"], []).append(r["event"])
    assert by_loc
    for seq in by_loc.values():
        assert seq[0] == "alert"
        assert all(a != b for a, b in zip(seq, seq[1:]))


def test_serving_row_equals_training_features_at_the_last_date(spark, sf001):
    d = read_table(spark, sf001, "daily_aggregates")
    real = daily.real_days(d)
    full = features.feature_frame(real, with_target=False)
    last = real.groupBy("location_id").agg(F.max("date").alias("date"))
    newest_first = Window.partitionBy("location_id").orderBy(F.desc("date"))
    last_ten = real.withColumn("_rn", F.row_number().over(newest_first)).filter("_rn <= 10")
    complete = last_ten.groupBy("location_id").agg(F.count("max_aqi").alias("n")).filter("n = 10")
    at_last = full.join(last, ["location_id", "date"]).join(complete.select("location_id"), "location_id")
    serving = features.serving_features(d).join(complete.select("location_id"), "location_id")
    cols = ["location_id", "date"] + features.FEATURES
    assert at_last.count() > 0
    assert sorted(at_last.select(*cols).collect()) == sorted(serving.select(*cols).collect())


def _canonical(value):
    """JSON value with every number as a float, so 91, 91.0 and 91.000 compare equal."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    return {k: _canonical(v) for k, v in value.items()}


def _key(value) -> str:
    return json.dumps(_canonical(value), sort_keys=True)


def test_parsed_records_match_the_bodies(spark, sf001):
    payloads = read_table(spark, sf001, "current_payloads").collect()
    expected = set()
    for p in {r["payload_id"]: r for r in payloads}.values():
        try:
            value = json.loads(p["body"]) if p["body"] else None
        except ValueError:
            continue
        if value is None:
            continue
        items = value if isinstance(value, list) else [value]
        for i, item in enumerate(items):
            expected.add((p["payload_id"], i, _key(item)))
    got = {(r["payload_id"], r["record_index"], _key(json.loads(r["record"])))
           for r in queries.parse_current_payloads(spark, sf001).collect()}
    assert got == expected


def test_backfill_rebuild_matches_sql(spark, sf001, tmp_path):
    store = Warehouse(spark, sf001, str(tmp_path / "wh"))
    result = jobs.backfill_historical_observations(store)
    combined = str(tmp_path / "combined")
    os.makedirs(combined)
    store.read("observations").write.parquet(os.path.join(combined, "observations.parquet"))
    sql = """
      WITH r AS (SELECT location_id, timestamp_utc, aqi FROM observations
        QUALIFY row_number() OVER (PARTITION BY location_id, timestamp_utc, pollutant,
          CASE WHEN pollutant IS NULL THEN id END ORDER BY id) = 1)
      SELECT location_id, CAST(timestamp_utc AS DATE) AS date, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
             min(aqi) AS min_aqi FROM r GROUP BY 1, 2"""
    _, rows = sql_rows(combined, sql)
    touched = {(r["location_id"], r["date"]) for r in result.rebuilt.collect()}
    want = normalize([r for r in rows if (r[0], r[1]) in touched])
    got = normalize([tuple(r)[:5] for r in result.rebuilt.collect()])
    assert got == want and len(got) == len(touched) > 0


def test_forest_training_summary(spark, sf001, tmp_path):
    store = Warehouse(spark, sf001, str(tmp_path / "wh"))
    path = str(tmp_path / "forest")
    summary = jobs.train_forest_model(store, path, num_trees=20).summary.first()
    n = queries.training_features(spark, sf001).count()
    assert summary["n_train"] + summary["n_test"] == n and summary["n_train"] == int(0.8 * n)
    _, base = sql_rows(sf001, STATEMENTS["baseline_mae"])
    assert abs(summary["baseline_mae"] - base[0][2]) < 1e-9
    assert summary["forest_mae"] is not None and summary["forest_mae"] >= 0
    forecast = jobs.forecast_forest(store, models.load_model(path))
    lo, hi = queries.training_features(spark, sf001).agg(F.min("target"), F.max("target")).first()
    rows = forecast.collect()
    assert rows and all(lo <= r["forecast_aqi"] <= hi for r in rows)
    complete = jobs.serving_rows(store).dropna(subset=features.FEATURES).count()
    assert len(rows) == complete


def test_hot_location_with_many_copies_per_key(spark, sf001, tmp_path, capsys):
    # Built from the regular table: the first location's readings are copied
    # (same key, later ids, shifted values) until it holds over a third of all rows.
    obs = read_table(spark, sf001, "observations")
    hot_id = obs.agg(F.min("location_id")).first()[0]
    hot = obs.filter(F.col("location_id") == hot_id)
    top = obs.agg(F.max("id")).first()[0]
    copies = [hot.withColumn("id", F.col("id") + F.lit(top * k)).withColumn("aqi", F.col("aqi") + F.lit(k))
              for k in range(1, 9)]
    skewed = obs
    for c in copies:
        skewed = skewed.unionByName(c)
    root = str(tmp_path / "skewed")
    skewed.write.parquet(os.path.join(root, "observations.parquet"))
    table = read_table(spark, root, "observations")
    share = table.filter(F.col("location_id") == hot_id).count() / table.count()
    assert share > 1 / 3
    cols, rows = sql_rows(root, STATEMENTS["daily_rollup"])
    assert normalize(queries.daily_rollup(spark, root).collect()) == normalize(rows)
    _, first = sql_rows(root, STATEMENTS["dedupe_observations"])
    assert normalize(queries.dedupe_observations(spark, root).collect()) == normalize(first)
    capsys.readouterr()
    queries.daily_rollup(spark, root).explain()
    plan = capsys.readouterr().out
    assert "partial_min_by" in plan and "partial_max" in plan
