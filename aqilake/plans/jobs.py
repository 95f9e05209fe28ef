"""End-to-end jobs over a :class:`~aqilake.sources.Warehouse`.

Each job reads the stored tables, computes its result set-based, stages the
result once (cutting the lineage, so nothing is recomputed by later steps or
by the caller), then performs its writes in a re-runnable order.  Jobs
return their main result as a DataFrame read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqilake import schemas
from aqilake.functions import utc_date
from aqilake.operators import alerts, daily, features, gaps, ingest, merge, models, quality, reports
from aqilake.session import scratch_base
from aqilake.sources import (
    Warehouse, current_records, historical_records, parse_historical_payloads, unreadable_payloads,
)

log = logging.getLogger(__name__)

DEFAULT_AS_OF = dt.datetime(2026, 6, 14, 12, 0, tzinfo=dt.timezone.utc)

# The five places the deployment was first configured with (name, latitude,
# longitude), in their original order; ids are assigned by the caller.
DEFAULT_SEED_PLACES = [
    ("Portland", 45.5152, -122.6784),
    ("Eugene", 44.0521, -123.0868),
    ("Salem", 44.9429, -123.0351),
    ("Bend", 44.0582, -121.3153),
    ("Medford", 42.3265, -122.8756),
]


def default_seeds() -> list[tuple]:
    """The configured places with ids 1 to 5."""
    return [(i + 1, *place) for i, place in enumerate(DEFAULT_SEED_PLACES)]



# -- ingest ---------------------------------------------------------------------------

@dataclass
class IngestResult:
    inserted: DataFrame
    report: DataFrame
    rejected: int


def normalized_current(store: Warehouse, pollutants: Sequence[str] | None = None,
                       payloads: DataFrame | None = None) -> DataFrame:
    """Landed current payloads parsed, filtered and normalised.

    Copies of a payload that landed twice are left in: the insert rule and
    the report both reduce by record position, so no shuffle of raw bodies
    is needed here.
    """
    payloads = store.read("current_payloads") if payloads is None else payloads
    records = ingest.filter_pollutants(current_records(payloads, dedupe=False), pollutants)
    return ingest.normalize_current(records)


def insert_readings(store: Warehouse, readings: DataFrame) -> DataFrame:
    """Add the readings that the insert rule admits to the stored ones; return them staged."""
    first_day = readings.agg(F.min(utc_date("timestamp_utc"))).first()[0]
    inserted = store.stage(ingest.readings_to_insert(store.read("observations", since=first_day), readings), "inserted")
    store.append("observations", inserted)
    return inserted


def insert_current(store: Warehouse, normalized: DataFrame) -> DataFrame:
    """Insert accepted current-feed readings; return them staged."""
    accepted, _ = ingest.split_rejected(normalized, store.read("locations"))
    return insert_readings(store, accepted.withColumn("id", ingest.reading_id("current", "payload_id")))


def ingest_current_observations(store: Warehouse, pollutants: Sequence[str] | None = None,
                                payloads: DataFrame | None = None) -> IngestResult:
    """Hourly ingest: parse payloads, normalise, insert readings whose key is new.

    Unparsable bodies are skipped; null-index and unknown-location records
    are rejected and counted.  A repeated run finds its readings stored and adds none.
    """
    normalized = store.stage(normalized_current(store, pollutants, payloads), "normalized")
    inserted = insert_current(store, normalized)
    report = store.stage(ingest.ingest_report(normalized, inserted, store.read("locations")), "ingest-report")
    rejected = report.agg(F.sum("rejected")).first()[0] or 0
    return IngestResult(inserted, report, int(rejected))


def normalized_historical(store: Warehouse) -> DataFrame:
    """Historical records filtered to known locations and normalised."""
    records = parse_historical_payloads(store.read("historical_payloads"))
    return ingest.known_locations(ingest.normalize_historical(records), store.read("locations"))


def ingest_new_payloads(store: Warehouse) -> IngestResult:
    """Ingest only payloads that no earlier call took in, and note them in the payload ledger afterwards."""
    payloads = store.read("current_payloads").join(store.read("payload_ledger"), "payload_id", "left_anti")
    taken = store.stage(payloads.select("payload_id").distinct(), "taken")
    result = ingest_current_observations(store, payloads=payloads)
    store.append("payload_ledger", taken)
    return result


@dataclass
class BackfillResult:
    rebuilt: DataFrame
    inserted: DataFrame
    missing_after: DataFrame


def backfill_historical_observations(store: Warehouse, start=quality.DEFAULT_START,
                                     end=quality.DEFAULT_END) -> BackfillResult:
    """Repair pass: insert missing historical readings, rebuild every touched day,
    then recount missing days per location."""
    historical = normalized_historical(store).withColumn("id", ingest.reading_id("historical", "request_id"))
    inserted = insert_readings(store, store.stage(historical, "historical"))
    touched = store.stage(inserted.select("location_id", utc_date("timestamp_utc").alias("date")).distinct(),
                          "touched")
    rebuilt = store.stage(daily.daily_aggregates(readings_on_days(store, touched)), "rebuilt")
    table = merge_daily(store, rebuilt)
    missing = quality.missing_days_by_location(quality.missing_dates(table, store.read("locations"), start, end))
    result = rebuilt.select(*daily.DAILY_KEY, *daily.MEASURES, F.lit(False).alias("is_interpolated"))
    return BackfillResult(result, inserted, store.stage(missing, "missing-after"))


@dataclass
class TimeCorrection:
    readings: DataFrame
    without_zone: int


def correct_reading_times(store: Warehouse) -> TimeCorrection:
    """Stored readings at their true UTC time, written beside the stored ones; of those that now share a key the first arrival stays."""
    moved = store.stage(ingest.true_times(store.read("observations")), "true-times")
    corrected = store.stage(ingest.dedupe_observations(moved), "corrected-readings")
    return TimeCorrection(corrected, moved.filter(~F.col("corrected")).count())


@dataclass
class RebuildResult:
    daily: DataFrame
    observations: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    store: Warehouse


def rebuild_daily_history(store: Warehouse, max_gap_days: int = gaps.MAX_GAP_DAYS) -> RebuildResult:
    """Rebuild readings and the daily table from the landed bodies of both feeds, as after a parser fix.

    The rebuilt tables go to a warehouse of their own, beside a quarantine of bodies that are not JSON and a count of
    each feed's records, for review before they take the place of the stored ones.
    """
    rebuilt = Warehouse(store.spark, None, store.scratch("rebuilt"))
    locations = store.read("locations")
    bodies = {"current": (store.read("current_payloads"), "payload_id"),
              "historical": (store.read("historical_payloads"), "request_id")}
    for feed, (payloads, key) in bodies.items():
        rebuilt.append("quarantine", unreadable_payloads(payloads, key, feed))

    current = ingest.normalize_current(current_records(bodies["current"][0]))
    historical = ingest.normalize_historical(parse_historical_payloads(bodies["historical"][0]))
    both = ingest.known_locations(ingest.combine_observations(current, historical, "raw_json"), locations)
    is_current = F.col("source") == "current"
    number = F.when(is_current, ingest.reading_id("current", "source_id")).otherwise(ingest.reading_id("historical", "source_id"))
    rebuilt.append("observations", both.withColumn("id", number))
    observations = rebuilt.read("observations")

    real = rebuilt.stage(daily.daily_rollup(observations).withColumn("is_interpolated", F.lit(False)), "real-days")
    table = rebuilt.replace_dates("daily_aggregates", real.unionByName(gaps.interpolate_gaps(real, max_gap_days)))

    read = current_records(bodies["current"][0]).select(F.lit("current").alias("feed")).unionAll(
        historical_records(bodies["historical"][0]).select(F.lit("historical").alias("feed")))
    kept = observations.select(F.when(F.col("id") < ingest.FIRST_ID["historical"], "current").otherwise("historical").alias("feed"))
    tally = reduce(DataFrame.unionByName, (
        rows.groupBy("feed").agg(*(F.count(F.lit(1) if name == own else F.lit(None)).alias(name) for name in ("read", "kept", "unreadable_bodies")))
        for own, rows in (("read", read), ("kept", kept), ("unreadable_bodies", rebuilt.read("quarantine")))))
    totals = tally.groupBy("feed").agg(*(F.sum(name).alias(name) for name in ("read", "kept", "unreadable_bodies")))
    rebuilt.append("feed_counts", totals.withColumn("rejected", F.col("read") - F.col("kept")))
    return RebuildResult(table, observations, rebuilt.read("quarantine"), rebuilt.read("feed_counts"), rebuilt)


# -- daily table ----------------------------------------------------------------------

def daily_table(store: Warehouse) -> DataFrame:
    """The stored daily table with the estimate flag read as the data model defines it
    (null, from rows written before the flag existed, means false)."""
    return daily.ensure_interpolated_flag(store.read("daily_aggregates"))


def readings_on_days(store: Warehouse, touched: DataFrame) -> DataFrame:
    """Stored readings of the (location, date) pairs in ``touched``; partitions of earlier days are not read."""
    first_day = touched.agg(F.min("date")).first()[0]
    return daily.observations_on_days(store.read("observations", since=first_day), touched)


def merge_daily(store: Warehouse, fresh: DataFrame) -> DataFrame:
    """Put fresh aggregates (staged by the caller) in place of the stored rows of their location and date."""
    first_day = fresh.agg(F.min("date")).first()[0]
    stored = store.read("daily_aggregates", since=first_day).join(fresh.select("date").distinct(), "date", "left_semi")
    return store.replace_dates("daily_aggregates", daily.upsert_daily(stored, fresh))


def refresh_daily_aggregates(store: Warehouse, as_of=DEFAULT_AS_OF, days: int = 2,
                             align_to_day: bool = False) -> DataFrame:
    """Hourly roll-up of recent readings of known locations, upserted by day."""
    readings = store.read("observations", since=daily.recent_cutoff(as_of, days).date())
    recent = daily.recent_observations(readings, as_of, days, align_to_day)
    recent = ingest.known_locations(recent, store.read("locations"))
    merge_daily(store, store.stage(daily.daily_aggregates(recent), "fresh"))
    return daily_table(store)


def upsert_daily_aggregates(store: Warehouse) -> DataFrame:
    """Merge a full re-aggregation of the observations into the daily table."""
    merge_daily(store, store.stage(daily.daily_aggregates(store.read("observations")), "fresh"))
    return daily_table(store)


@dataclass
class InterpolationResult:
    estimates: DataFrame
    table: DataFrame
    report: DataFrame


def backfill_interpolation(store: Warehouse, max_gap_days: int = gaps.MAX_GAP_DAYS) -> InterpolationResult:
    """Add flagged linear estimates for short gaps where no row exists yet."""
    current = store.read("daily_aggregates")
    report = store.stage(gaps.interpolation_report(current, max_gap_days), "interpolation-report")
    estimates = store.stage(gaps.new_estimates(current, max_gap_days), "estimates")
    stored = current.join(estimates.select("date").distinct(), "date", "left_semi")
    store.replace_dates("daily_aggregates", daily.insert_missing_days(stored, estimates))
    return InterpolationResult(estimates, daily_table(store), report)


# -- models ---------------------------------------------------------------------------

def model_folder(store: Warehouse, kind: str, **params) -> str:
    """The model location for the store's present real days and one parameter set.

    Training saves there and forecasting loads from there. The name holds a
    fingerprint of the rows, so a model fitted on other data is never loaded.
    """
    real = daily.real_days(store.read("daily_aggregates"))
    row_hash = F.xxhash64(*real.columns).cast("decimal(20,0)")
    fingerprint = tuple(real.agg(F.count("*"), F.sum(row_hash)).first())
    digest = hashlib.sha1(repr((fingerprint, sorted(params.items()))).encode()).hexdigest()[:16]
    return f"{scratch_base(store.spark)}/aqilake/models/{kind}-{digest}"


@dataclass
class ForestTraining:
    summary: DataFrame
    model: models.PipelineModel | None


def train_forest_model(store: Warehouse, model_path: str, num_trees: int = 100, seed: int = 42,
                       max_depth: int = 10, fraction: float = 0.8, min_rows: int = 20) -> ForestTraining:
    """Build features from real days, split, score the lag baseline, fit and save the forest."""
    frame = store.stage(features.training_features(store.read("daily_aggregates")), "features")
    split = store.stage(features.train_test_split(frame, fraction, min_rows), "split")
    train = split.filter("in_train")
    test = split.filter("in_test")
    n_train = train.count()
    spark = store.spark
    if n_train == 0:
        summary = spark.createDataFrame(
            [(0, 0, None, None)], "n_train bigint, n_test bigint, baseline_mae double, forest_mae double"
        )
        return ForestTraining(summary, None)
    model = models.train_forest(train, num_trees, seed, max_depth)
    models.save_model(model, model_path)
    cmp = models.compare_models(model, test)
    row = {r["model"]: (r["n_test"], r["mae"]) for r in cmp.collect()}
    n_test, base = row["baseline_lag1"]
    summary = spark.createDataFrame(
        [(n_train, n_test, base, row["random_forest"][1])],
        "n_train bigint, n_test bigint, baseline_mae double, forest_mae double",
    )
    return ForestTraining(summary, model)


@dataclass
class HorizonForecasts:
    forecasts: DataFrame
    scores: DataFrame


def forecast_horizons(store: Warehouse, model_path: str, horizons: Sequence[int] = (1, 2, 3), fraction: float = 0.8,
                      num_trees: int = 100, seed: int = 42) -> HorizonForecasts:
    """Forecast each known location's maximum several days ahead, with one forest that has the horizon as a feature.

    The forest learns from the first ``fraction`` of the dates and is scored on the later ones, beside
    persistence.  It is saved at ``model_path``.  Without rows to learn from, the job says so and gives no forecast.
    """
    rows = store.stage(features.horizon_features(store.read("daily_aggregates"), horizons), "horizon-features")
    split = features.split_by_date(rows, fraction)
    train = split.filter("in_train")
    if train.limit(1).count() == 0:
        log.warning("No real days to learn from: no forecast.")
        spark = store.spark
        return HorizonForecasts(spark.createDataFrame([], models.HORIZON_FORECAST), spark.createDataFrame([], models.HORIZON_SCORE))
    model = models.train_forest(train, num_trees, seed, features=[*features.FEATURES, "horizon"])
    models.save_model(model, model_path)
    serving = serving_rows(store).dropna(subset=features.FEATURES)
    return HorizonForecasts(store.stage(models.forecast_ahead(model, serving, horizons), "horizon-forecasts"),
                            store.stage(models.score_horizons(model, split.filter("in_test")), "horizon-scores"))


@dataclass
class Backtest:
    months: DataFrame
    accepted: bool


def backtest_models(store: Warehouse, candidate_path: str, num_trees: int = 100, seed: int = 42) -> Backtest:
    """Replay past months to decide whether a newly trained forest may go live.

    Each month's forecasts come from a forest that learned from earlier target dates only,
    beside persistence and each location's earlier mean. A location takes part once it has a
    real day before the month. If the forest's mean absolute error over all months is below both
    others, one that learned from all rows is saved at ``candidate_path``; the live model stays as it is.
    The errors of the forest are null for a month without earlier rows, and such months don't count for it.
    """
    rows = store.stage(features.replay_features(store.read("daily_aggregates")), "replay")
    tested = rows.filter(F.col("mean_before").isNotNull())
    months = [r[0] for r in tested.select("month").distinct().orderBy("month").collect()]  # no more than the calendar has
    scored = []
    for month in months:
        earlier = rows.filter(F.col("target_date") < F.lit(month))
        of_month = tested.filter(F.col("month") == F.lit(month))
        if earlier.limit(1).count():
            forecast = models.train_forest(earlier, num_trees, seed).transform(of_month).drop("features")
        else:
            forecast = of_month.withColumn("prediction", F.lit(None).cast("double"))
        scored.append(store.stage(forecast, "replayed"))
    if not scored:
        log.warning("No month to replay: no forest is saved.")
        scored = [tested.withColumn("prediction", F.lit(None).cast("double"))]
    replayed = reduce(DataFrame.unionByName, scored)
    errors = models.replay_errors()
    total = replayed.filter(F.col("prediction").isNotNull()).agg(*errors).first()
    accepted = total["forest_mae"] is not None and total["forest_mae"] < min(total["persistence_mae"], total["mean_mae"])
    if accepted:
        models.save_model(models.train_forest(rows, num_trees, seed), candidate_path)
    by_month = replayed.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), *errors)
    return Backtest(store.stage(by_month, "backtest"), accepted)


def train_baseline_model(store: Warehouse, model_path: str, strategy: str = "persistence") -> DataFrame:
    """Fit a baseline on real rows and save it; nothing is saved without real rows."""
    real = daily.real_days(store.read("daily_aggregates"))
    model = models.fit_baseline(real, strategy)
    means = store.stage(model.means, "means") if model.means is not None else store.spark.createDataFrame(
        [], models.MEANS_SCHEMA
    )
    if real.limit(1).count() > 0:
        models.BaselineModel(strategy, means if strategy == "mean" else None).save(model_path)
    return means


def serving_rows(store: Warehouse, n: int = 10) -> DataFrame:
    """Serving features of known locations."""
    serving = features.serving_features(store.read("daily_aggregates"), n)
    return ingest.known_locations(serving, store.read("locations"))


def forecast_persistence(store: Warehouse) -> DataFrame:
    return models.forecast_next_day(serving_rows(store), models.BaselineModel("persistence", None),
                                    models.PERSISTENCE_MODEL_NAME)


def forecast_mean(store: Warehouse) -> DataFrame:
    """Next-day forecast of each known location by its mean real daily maximum."""
    model = models.fit_baseline(daily.real_days(store.read("daily_aggregates")), "mean")
    return models.forecast_next_day(serving_rows(store), model, models.MEAN_MODEL_NAME)


def forecast_forest(store: Warehouse, model: models.PipelineModel) -> DataFrame:
    return models.forecast_next_day(serving_rows(store), model, models.FOREST_MODEL_NAME)


# -- forecasts and alerts ---------------------------------------------------------------

def write_forecasts(store: Warehouse, new: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert a run's forecasts (staged by the caller), rewriting only the target dates they touch."""
    first_day = new.agg(F.min("target_date")).first()[0]
    stored = store.read("forecasts", since=first_day).join(new.select("target_date").distinct(), "target_date", "left_semi")
    return store.replace_dates("forecasts", merge.upsert_forecasts(stored, new, as_of))


def queue_messages(store: Warehouse, transitions: DataFrame, as_of=DEFAULT_AS_OF,
                   threshold: int = alerts.THRESHOLD) -> DataFrame:
    """Append the step's alert and all-clear messages not yet in the outbox."""
    messages = store.stage(alerts.alert_messages(transitions, store.read("locations"), as_of, threshold), "messages")
    fresh = alerts.new_messages(messages, store.read("alert_outbox"))
    store.append("alert_outbox", fresh)
    return messages


def alert_state(store: Warehouse) -> DataFrame:
    """The present alert state of every location that has one."""
    return alerts.latest_alert_state(store.read("alert_state"), store.read("alert_log"))


def advance_alerts(store: Warehouse, current: DataFrame, as_of=DEFAULT_AS_OF,
                   threshold: int = alerts.THRESHOLD) -> DataFrame:
    """One state-machine step: messages go to the outbox first, then changed states to the log.

    Nothing is overwritten, so a step that fails leaves every alert as it was.
    """
    state = alert_state(store)
    transitions = store.stage(alerts.alert_transitions(current, state, as_of, threshold), "transitions")
    queue_messages(store, transitions, as_of, threshold)
    changed = store.stage(alerts.state_changes(state, transitions), "changed-states")
    store.append("alert_log", changed.withColumn("logged_at", F.current_timestamp()))
    return transitions


@dataclass
class ForecastRun:
    transitions: DataFrame
    staleness: DataFrame
    forecasts: DataFrame | None


def forecast_and_alert(store: Warehouse, as_of=DEFAULT_AS_OF, threshold: int = alerts.THRESHOLD,
                       model_name: str = models.PERSISTENCE_MODEL_NAME,
                       model: models.PipelineModel | models.BaselineModel | None = None) -> ForecastRun:
    """Forecast each location's next day, upsert forecasts, advance alerts, queue messages.

    Staleness is reported, never used as a filter.  Without real rows no
    forecast is written and the alert state is left as it is.
    """
    stale = store.stage(reports.staleness(store.read("daily_aggregates"), as_of), "staleness")
    model = model or models.BaselineModel("persistence", None)
    new = store.stage(models.forecast_next_day(serving_rows(store), model, model_name), "forecast")
    if new.limit(1).count() == 0:
        empty = store.spark.createDataFrame([], alerts_transition_schema())
        return ForecastRun(empty, stale, None)
    table = write_forecasts(store, new, as_of)
    transitions = advance_alerts(store, new, as_of, threshold)
    return ForecastRun(transitions, stale, table)


def alerts_transition_schema() -> str:
    return ("location_id bigint, target_date date, forecast_aqi int, event string, in_alert boolean, "
            "alert_started_at timestamp, last_forecast_aqi int")


@dataclass
class CycleResult:
    ingest_report: DataFrame
    daily: DataFrame
    transitions: DataFrame
    staleness: DataFrame


def hourly_cycle(store: Warehouse, as_of=DEFAULT_AS_OF, threshold: int = alerts.THRESHOLD,
                 model_name: str = models.PERSISTENCE_MODEL_NAME,
                 model: models.PipelineModel | models.BaselineModel | None = None) -> CycleResult:
    """One whole pass: ingest landed payloads, refresh recent days, forecast, alert.

    The steps share the store, so each one sees what the previous wrote;
    every step is re-runnable on its own.
    """
    ingested = ingest_new_payloads(store)
    table = refresh_daily_aggregates(store, as_of, align_to_day=True)  # part of a day must not replace the whole
    run = forecast_and_alert(store, as_of, threshold, model_name, model)
    return CycleResult(ingested.report, table, run.transitions, run.staleness)


# -- tables ---------------------------------------------------------------------------

def initialize_tables(store: Warehouse) -> DataFrame:
    """Make sure the five stored tables exist with their fixed schemas.

    Absent tables are created empty; daily rows without a flag get false.
    Reports per table whether it existed and its row count afterwards.
    """
    rows = []
    for name in schemas.STORED_TABLES:
        existed = store.exists(name)
        if not existed:
            store.append(name, store.read(name))
        elif name == "daily_aggregates":
            current = store.read(name)
            unflagged = current.filter(F.col("is_interpolated").isNull()).select("date").distinct()
            dates = current.join(unflagged, "date", "left_semi")
            store.replace_dates(name, daily.ensure_interpolated_flag(dates))
        rows.append((name, existed))
    spark = store.spark
    flags = spark.createDataFrame(rows, "table_name string, existed boolean")
    counts = quality.table_counts({n: store.read(n) for n in schemas.STORED_TABLES}, schemas.STORED_TABLES)
    return flags.join(counts, "table_name").select("table_name", "existed", "row_count")


def seed_locations(store: Warehouse, seeds: Sequence[tuple] | None = None) -> DataFrame:
    """Add seed locations whose id is not stored yet, and return the table."""
    seeds = default_seeds() if seeds is None else seeds
    new = merge.new_locations(store.read("locations"), merge.seed_frame(store.spark, seeds))
    store.append("locations", store.stage(new, "seeds"))
    return store.read("locations")


@dataclass
class LocationMerge:
    replaced: DataFrame
    store: Warehouse


def merge_duplicate_locations(store: Warehouse) -> LocationMerge:
    """Fold places that were seeded more than once into their first id, in copies of all six tables.

    The merged tables go to a warehouse of their own for review.  Of readings with one key the first arrival stays, of
    daily rows a measured one, of alert states one that is alerting.
    """
    merged = Warehouse(store.spark, None, store.scratch("merged"))
    replaced = store.stage(merge.replaced_ids(store.read("locations")), "replaced-ids")
    merged.append("locations", store.read("locations").join(replaced, F.col("id") == F.col("replaced_id"), "left_anti"))
    merged.append("location_counties", merge.fold_locations(store.read("location_counties"), replaced, ["location_id"]))
    merged.append("observations", merge.fold_locations(
        store.read("observations"), replaced, ingest.OBSERVATION_KEY, F.col("id"), nullable="pollutant"))
    days = merge.fold_locations(daily_table(store), replaced, daily.DAILY_KEY, F.col("is_interpolated"), F.col("max_aqi").isNull())
    merged.replace_dates("daily_aggregates", merged.stage(days, "days"))
    forecasts = merge.fold_locations(store.read("forecasts"), replaced, merge.FORECAST_KEY, nullable="model_name")
    merged.replace_dates("forecasts", merged.stage(forecasts, "forecasts"))
    merged.append("alert_state", merge.fold_locations(alert_state(store), replaced, ["location_id"], ~F.col("in_alert")))
    return LocationMerge(replaced, merged)
