"""Named queries: each takes ``(spark, root)``, where ``root`` is a dataset
folder holding one Parquet dataset per table, and returns a DataFrame.

Read-only queries are lazy plans over the tables.  Queries that are jobs
(ingest, backfills, upserts, forecasting) run their writes against a fresh
warehouse on the session's shared scratch base, so the landing folder is
never modified, and return their result read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqilake.functions import utc_date
from aqilake.operators import alerts, daily, features, ingest, models, quality, reports
from aqilake.plans import jobs
from aqilake.sources import (
    Warehouse,
    current_records,
    parse_current_payloads as parse_current,
    parse_historical_payloads as parse_historical,
    read_table,
)
from aqilake.streaming.alerts import run_alert_stream
from aqilake.streaming.daily import run_daily_stream, run_window_stream
from aqilake.streaming.ingest import run_ingest_stream

AS_OF = jobs.DEFAULT_AS_OF
MEAN_FIT_END = dt.date(2026, 5, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _store(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.for_run(spark, root)


def _forest_path(store: Warehouse) -> str:
    return jobs.model_folder(store, "forest", num_trees=100, seed=42, max_depth=10)


def _trained_forest(store: Warehouse) -> models.PipelineModel:
    """Run the training job unless its model for these days is saved already; then load it as a forecasting run does."""
    path = _forest_path(store)
    if not models.model_exists(path):
        jobs.train_forest_model(store, path)
    return models.load_model(path)


# -- payloads and ingest ----------------------------------------------------------------

def parse_current_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per current-feed record (payloads landed twice counted once), re-serialised as JSON."""
    return parse_current(_t(spark, root, "current_payloads"))


def parse_historical_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per element of each historical envelope's Data list."""
    cols = ["request_id", "location_id", "record_index", "date_local", "parameter_code", "parameter",
            "sample_duration_code", "aqi"]
    return parse_historical(_t(spark, root, "historical_payloads")).select(*cols)


def filter_pollutants(spark: SparkSession, root: str) -> DataFrame:
    """Current-feed records whose pollutant name is PM2.5 or O3, case-insensitively."""
    records = current_records(_t(spark, root, "current_payloads"))
    kept = ingest.filter_pollutants(records, ingest.DEFAULT_POLLUTANTS)
    return kept.select("payload_id", "record_index", "location_id",
                       F.try_variant_get("record", "$.ParameterName", "string").alias("parameter_name"))


def normalize_current_records(spark: SparkSession, root: str) -> DataFrame:
    """Current-feed records with a usable date and hour, as observation rows."""
    norm = ingest.normalize_current(current_records(_t(spark, root, "current_payloads")))
    return norm.drop("raw_json")


def filter_historical_records(spark: SparkSession, root: str) -> DataFrame:
    """Historical records that are 24-hour block averages with an index value."""
    kept = ingest.filter_historical(parse_historical(_t(spark, root, "historical_payloads")))
    return kept.select("request_id", "record_index", "location_id", "parameter_code", "aqi")


def normalize_historical_records(spark: SparkSession, root: str) -> DataFrame:
    """Kept historical records at midnight UTC with mapped pollutant and category, first per key."""
    norm = ingest.normalize_historical(parse_historical(_t(spark, root, "historical_payloads")))
    return norm.drop("raw_json")


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings reduced to the first arrival per location, hour and pollutant."""
    return ingest.dedupe_observations(_t(spark, root, "observations").drop("raw_json"))


def _normalized_once(spark: SparkSession, root: str) -> DataFrame:
    """Normalised current readings, stored because the insert rule reads them several times."""
    norm = ingest.normalize_current(current_records(_t(spark, root, "current_payloads"))).drop("raw_json")
    return _store(spark, root).stage(norm, "normalized")


def insert_observations(spark: SparkSession, root: str) -> DataFrame:
    """Normalised current readings that the insert rule would add to the stored observations."""
    norm = _normalized_once(spark, root)
    inserted = ingest.insert_observations(_t(spark, root, "observations"), norm)
    return inserted.select("payload_id", "record_index", "location_id", "timestamp_utc", "aqi", "category",
                           "pollutant")


def combine_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current and historical feed rows as one reading set; the current feed wins a shared key."""
    current = ingest.normalize_current(current_records(_t(spark, root, "current_payloads")))
    historical = ingest.normalize_historical(parse_historical(_t(spark, root, "historical_payloads")))
    return ingest.combine_observations(current, historical)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per location: current-feed records fetched, inserted, duplicates and rejected."""
    norm = _normalized_once(spark, root)
    locations = _t(spark, root, "locations")
    accepted, _ = ingest.split_rejected(norm, locations)
    inserted = ingest.insert_observations(_t(spark, root, "observations"), accepted)
    return ingest.ingest_report(norm, inserted, locations)


def ingest_current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly ingest job and return the readings it inserted."""
    result = jobs.ingest_current_observations(_store(spark, root))
    return result.inserted.select("payload_id", "record_index", "location_id", "timestamp_utc", "aqi",
                                  "category", "pollutant", "raw_json")


def stream_ingest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Run the continuous ingest over the landed payloads and return what it inserted."""
    return run_ingest_stream(_store(spark, root), f"{root}/current_payloads.parquet").inserted


def backfill_historical_observations(spark: SparkSession, root: str) -> DataFrame:
    """Run the historical repair job and return the daily rows it rebuilt."""
    return jobs.backfill_historical_observations(_store(spark, root)).rebuilt


def rebuild_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild readings and days from the landed bodies of both feeds and return the rebuilt daily table."""
    return jobs.rebuild_daily_history(_store(spark, root)).daily


# -- daily table ------------------------------------------------------------------------

def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Max, mean and min index per location and UTC day over first-arrival readings."""
    return daily.daily_aggregates(_t(spark, root, "observations"))


def recent_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings at or after as_of minus two days (the hourly refresh input)."""
    return daily.recent_observations(_t(spark, root, "observations").drop("raw_json"), AS_OF)


def refresh_daily_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly daily refresh and return the whole daily table afterwards."""
    return jobs.refresh_daily_aggregates(_store(spark, root), AS_OF)


def upsert_daily_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Merge a full re-aggregation of the readings into the daily table and return it."""
    return jobs.upsert_daily_aggregates(_store(spark, root))


def stream_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the continuous daily refresh over the readings and return the daily table."""
    return run_daily_stream(_store(spark, root), f"{root}/observations.parquet").daily


def stream_daily_window(spark: SparkSession, root: str) -> DataFrame:
    """Roll the landed payloads up by day as a stream, each reading counted once, and return all days."""
    return run_window_stream(_store(spark, root), f"{root}/current_payloads.parquet").daily


def ensure_interpolated_flag(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows with a definite estimate flag (null becomes false)."""
    return daily.ensure_interpolated_flag(_t(spark, root, "daily_aggregates"))


def real_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows that are measurements, not estimates."""
    return daily.real_days(_t(spark, root, "daily_aggregates"))


def insert_interpolated_days(spark: SparkSession, root: str) -> DataFrame:
    """Run the interpolation backfill and return the daily table afterwards."""
    return jobs.backfill_interpolation(_store(spark, root)).table


def backfill_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Run the interpolation backfill and return the estimates it added."""
    return jobs.backfill_interpolation(_store(spark, root)).estimates


# -- audits -----------------------------------------------------------------------------

def _stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ["locations", "observations", "daily_aggregates", "forecasts", "alert_state"]
    return {n: _t(spark, root, n) for n in names}


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Not-null, unique-key and foreign-key violations per stored table and rule."""
    return quality.check_constraints(_stored_tables(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the daily, observation and location tables."""
    return quality.table_counts(_stored_tables(spark, root))


def time_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest reading time and daily date."""
    return quality.time_ranges(_t(spark, root, "observations"), _t(spark, root, "daily_aggregates"))


def observations_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings per location name."""
    return quality.observations_per_location(_t(spark, root, "observations"), _t(spark, root, "locations"))


def pollutant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings per location name and pollutant."""
    return quality.pollutant_counts(_t(spark, root, "observations"), _t(spark, root, "locations"))


def location_pollutants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pollutants recorded at each known location."""
    return quality.location_pollutants(_t(spark, root, "observations"), _t(spark, root, "locations"))


def location_params(spark: SparkSession, root: str) -> DataFrame:
    """Sorted historical-feed parameter codes of each location's pollutants."""
    return quality.location_params(location_pollutants(spark, root))


def coverage_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every location and day of the audit range, marked 1 when a daily row exists."""
    return quality.coverage_grid(_t(spark, root, "daily_aggregates"), _t(spark, root, "locations"))


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Location-days of the audit range with no daily row."""
    return quality.missing_dates(_t(spark, root, "daily_aggregates"), _t(spark, root, "locations"))


def missing_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing days per location name in the audit range."""
    return quality.missing_day_counts(missing_dates(spark, root))


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """The historical-feed work list: missing day by parameter code, with county codes."""
    return quality.backfill_requests(missing_dates(spark, root), location_params(spark, root),
                                     _t(spark, root, "location_counties"))


def observation_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's category recomputed from its index, and whether the stored one disagrees."""
    return quality.observation_categories(_t(spark, root, "observations"))


def initialize_tables(spark: SparkSession, root: str) -> DataFrame:
    """Make sure the five stored tables exist; report whether each existed and its row count."""
    return jobs.initialize_tables(_store(spark, root))


def seed_locations(spark: SparkSession, root: str) -> DataFrame:
    """The locations table after adding the configured places whose ids are new."""
    return jobs.seed_locations(_store(spark, root))


# -- features and models --------------------------------------------------------------

def _real(spark: SparkSession, root: str) -> DataFrame:
    return daily.real_days(_t(spark, root, "daily_aggregates"))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Maximum index of the previous one, two and three real rows."""
    return features.lag_features(_real(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing three- and seven-row means of the daily maximum."""
    return features.rolling_features(_real(spark, root))


def next_day_target(spark: SparkSession, root: str) -> DataFrame:
    """The next real row's maximum: the training target."""
    return features.next_day_target(_real(spark, root))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """The training frame: real rows with every feature and the target present."""
    return features.training_features(_t(spark, root, "daily_aggregates"))


def recent_real_days(spark: SparkSession, root: str) -> DataFrame:
    """The last ten real daily rows of each location."""
    return features.recent_real_days(_t(spark, root, "daily_aggregates"))


def serving_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per location for the next-day forecast."""
    return features.serving_features(_t(spark, root, "daily_aggregates"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Positional 80/20 flags over the training frame sorted by location and date."""
    split = features.train_test_split(training_features(spark, root))
    return split.select("location_id", "date", "in_train", "in_test")


def baseline_mae(spark: SparkSession, root: str) -> DataFrame:
    """Test-set error of predicting the next real maximum by lag1."""
    split = features.train_test_split(training_features(spark, root))
    return models.baseline_mae(split.filter("in_test"), "lag1")


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each real row's own maximum as the baseline prediction."""
    return models.persistence_forecast(_real(spark, root))


def mean_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per-location mean maximum fitted before 2026-05-01, applied from that date on."""
    return models.mean_forecast(_real(spark, root), MEAN_FIT_END)


def train_baseline_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the mean baseline; return each location's fitted mean."""
    store = _store(spark, root)
    return jobs.train_baseline_model(store, f"{store.folder}/models/baseline-mean", "mean")


def train_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, score and save the random forest; return the split sizes and both errors."""
    store = _store(spark, root)
    return jobs.train_forest_model(store, _forest_path(store)).summary


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Test-set error of the saved forest beside the lag1 baseline."""
    store = _store(spark, root)
    model = _trained_forest(store)
    split = store.stage(features.train_test_split(features.training_features(store.read("daily_aggregates"))),
                        "split")
    return models.compare_models(model, split.filter("in_test"))


def forecast_next_day_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Next-day persistence forecast of each known location."""
    return jobs.forecast_persistence(_store(spark, root))


def forecast_next_day_mean(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecast of each known location by its mean real daily maximum."""
    return jobs.forecast_mean(_store(spark, root))


def forecast_next_day_forest(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecast of each known location with the saved random forest."""
    store = _store(spark, root)
    model = _trained_forest(store)
    return jobs.forecast_forest(store, model)


def forecast_three_days(spark: SparkSession, root: str) -> DataFrame:
    """Train a forest for several horizons and forecast each known location one, two and three days ahead."""
    store = _store(spark, root)
    return jobs.forecast_horizons(store, f"{store.folder}/models/horizons").forecasts


def backtest_models(spark: SparkSession, root: str) -> DataFrame:
    """Monthly errors of a forest that knew only earlier days, beside both baselines; a better forest is saved as a candidate."""
    store = _store(spark, root)
    return jobs.backtest_models(store, f"{store.folder}/models/candidate").months


def upsert_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert this run's persistence forecasts and return the whole forecasts table."""
    store = _store(spark, root)
    return jobs.write_forecasts(store, store.stage(jobs.forecast_persistence(store), "forecast"), AS_OF)


# -- forecasts, alerts and reports ------------------------------------------------------

def high_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts at or above the alert threshold."""
    return reports.high_forecasts(_t(spark, root, "forecasts"))


def forecast_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every stored forecast with its dashboard label."""
    return reports.forecast_labels(_t(spark, root, "forecasts"))


def threshold_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many locations' latest forest forecasts reach the threshold, and the largest."""
    return reports.threshold_summary(_t(spark, root, "forecasts"))


def staleness(spark: SparkSession, root: str) -> DataFrame:
    """Age of the newest real daily row and whether it is stale."""
    return reports.staleness(_t(spark, root, "daily_aggregates"), AS_OF)


def _transitions(spark: SparkSession, root: str) -> DataFrame:
    current = alerts.latest_model_forecasts(_t(spark, root, "forecasts"))
    return alerts.alert_transitions(current, _t(spark, root, "alert_state"), AS_OF)


def alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    """One alert state-machine step for the latest forest forecasts."""
    return _transitions(spark, root)


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Queue and return the outbox messages of one state-machine step."""
    store = _store(spark, root)
    transitions = store.stage(_transitions(spark, root), "transitions")
    return jobs.queue_messages(store, transitions, AS_OF)


def upsert_alert_state(spark: SparkSession, root: str) -> DataFrame:
    """Apply one state-machine step and return the alert state table."""
    store = _store(spark, root)
    current = alerts.latest_model_forecasts(store.read("forecasts"))
    jobs.advance_alerts(store, current, AS_OF)
    return jobs.alert_state(store)


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """The state machine replayed over each location's forest forecasts."""
    return alerts.alert_history(_t(spark, root, "forecasts"))


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming state machine over the forecasts and return its events."""
    return run_alert_stream(_store(spark, root), f"{root}/forecasts.parquet").events


def forecast_and_alert(spark: SparkSession, root: str) -> DataFrame:
    """Run the forecast-and-alert job and return its alert transitions."""
    return jobs.forecast_and_alert(_store(spark, root), AS_OF).transitions


def forecast_and_alert_forest(spark: SparkSession, root: str) -> DataFrame:
    """Run the forecast-and-alert job with the saved random forest and return its alert transitions."""
    store = _store(spark, root)
    model = _trained_forest(store)
    run = jobs.forecast_and_alert(store, AS_OF, model_name=models.FOREST_MODEL_NAME, model=model)
    return run.transitions.select("location_id", "target_date", "forecast_aqi",
                                  F.lit(models.FOREST_MODEL_NAME).alias("model_name"), "event", "in_alert",
                                  "alert_started_at", "last_forecast_aqi")


def hourly_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest, daily refresh and forecast-and-alert in turn; return the transitions."""
    return jobs.hourly_cycle(_store(spark, root), AS_OF).transitions


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast at each location's latest target date, with the location name."""
    return reports.latest_forecasts(_t(spark, root, "forecasts"), _t(spark, root, "locations"))


def with_location_name(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows of known locations with their names."""
    named = reports.with_location_name(_t(spark, root, "daily_aggregates"), _t(spark, root, "locations"))
    return named.select("location_id", "name", "date", "max_aqi", "mean_aqi", "min_aqi", "is_interpolated")


def history_window(spark: SparkSession, root: str) -> DataFrame:
    """Named daily rows within 60 days of the newest daily date."""
    return reports.history_window(_t(spark, root, "daily_aggregates"), _t(spark, root, "locations"))


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    """History-window maxima labelled as real or estimated points."""
    return reports.trend_series(history_window(spark, root))


def daily_listing(spark: SparkSession, root: str) -> DataFrame:
    """The history window by name ascending, then date descending."""
    return reports.daily_listing(history_window(spark, root))


def forecast_cards(spark: SparkSession, root: str) -> DataFrame:
    """One newest forecast per location name, with label and alert flag."""
    return reports.forecast_cards(_t(spark, root, "forecasts"), _t(spark, root, "locations"))


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts paired with the recorded maximum of their target date."""
    return reports.forecast_vs_actual(_t(spark, root, "forecasts"), _t(spark, root, "daily_aggregates"),
                                      _t(spark, root, "locations"))


def forecast_mae(spark: SparkSession, root: str) -> DataFrame:
    """One pooled mean absolute error over all forecast-actual pairs."""
    return reports.forecast_mae(forecast_vs_actual(spark, root))


def forecast_accuracy_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model: pairs, mean absolute error and bias against real days."""
    pairs = reports.forecast_vs_actual(_t(spark, root, "forecasts"), _t(spark, root, "daily_aggregates"),
                                       _t(spark, root, "locations"), real_only=True)
    return reports.forecast_accuracy_by_model(pairs)


# -- reviews -----------------------------------------------------------------------------

def coverage_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Presence matrix of the daily table: every location name against every day of the audit range."""
    return quality.coverage_matrix(_t(spark, root, "daily_aggregates"), _t(spark, root, "locations"))


def monthly_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measured days per location, month and index band, with the worst day."""
    return reports.monthly_air_quality(_t(spark, root, "daily_aggregates"), _t(spark, root, "locations"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Past alerts from start to end, with how many of their measured days reached the threshold."""
    return alerts.alert_episodes(_t(spark, root, "forecasts"), _t(spark, root, "daily_aggregates"))


def alert_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """What warning at each possible forecast level would have caught, missed and falsely announced, per model."""
    return reports.alert_threshold_curve(_t(spark, root, "forecasts"), _t(spark, root, "daily_aggregates"))


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the current feed has given for a reading and when it was known."""
    return ingest.reading_revisions(current_records(_t(spark, root, "current_payloads")))


def correct_reading_times(spark: SparkSession, root: str) -> DataFrame:
    """Give the stored readings their true UTC time and return them."""
    return jobs.correct_reading_times(_store(spark, root)).readings


def diagnose_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """How far the data of each location-day without a measured row got, up to the last whole day before AS_OF."""
    current, historical = _t(spark, root, "current_payloads"), _t(spark, root, "historical_payloads")
    landed = current.select("location_id", utc_date("fetched_at").alias("date")).unionByName(
        historical.select("location_id", F.try_to_date("bdate", "yyyyMMdd").alias("date")))
    days = [df.select("location_id", utc_date("timestamp_utc").alias("date"))
            for df in (_t(spark, root, "observations"), combine_observations(spark, root))]
    return quality.diagnose_missing_days(
        _t(spark, root, "daily_aggregates"), _t(spark, root, "locations"), *days, landed,
        end=AS_OF.date() - dt.timedelta(days=1))


def merge_duplicate_locations(spark: SparkSession, root: str) -> DataFrame:
    """Fold places that were seeded more than once into one in all tables; return the merged daily table."""
    return jobs.merge_duplicate_locations(_store(spark, root)).store.read("daily_aggregates")
