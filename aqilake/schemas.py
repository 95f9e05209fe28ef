"""Fixed schemas of the stored tables and the landed feed payloads."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

LOCATION_COUNTIES = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("county_code", T.StringType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("raw_json", T.StringType()),
])

DAILY_AGGREGATES = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("max_aqi", T.IntegerType()),
    T.StructField("mean_aqi", T.DoubleType()),
    T.StructField("min_aqi", T.IntegerType()),
    T.StructField("is_interpolated", T.BooleanType()),
])

FORECASTS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("forecast_aqi", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ALERT_STATE = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("in_alert", T.BooleanType()),
    T.StructField("alert_started_at", T.TimestampType()),
    T.StructField("last_forecast_aqi", T.IntegerType()),
])

CURRENT_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

HISTORICAL_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("param_code", T.StringType()),
    T.StructField("bdate", T.StringType()),
    T.StructField("body", T.StringType()),
])

ALERT_OUTBOX = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("forecast_aqi", T.IntegerType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("threshold", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Payload ids a continuous ingest has already processed.
PAYLOAD_LEDGER = T.StructType([T.StructField("payload_id", T.LongType())])

# Counts of each micro-batch of a continuous ingest.
INGEST_COUNTS = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("fetched", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("duplicates", T.LongType()),
    T.StructField("rejected", T.LongType()),
])

# Every change of a location's alert state; the latest one holds.
ALERT_LOG = T.StructType([*ALERT_STATE.fields, T.StructField("logged_at", T.TimestampType())])

# Daily roll-up of a continuous ingest by itself.
DAILY_WINDOW = T.StructType(DAILY_AGGREGATES.fields[:-1])

# Landed bodies that are not JSON.
QUARANTINE = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

# What became of each feed's records in a rebuild.
FEED_COUNTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("read", T.LongType()),
    T.StructField("kept", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("unreadable_bodies", T.LongType()),
])

# Every table a job may read, by name.
TABLES = {
    "locations": LOCATIONS,
    "location_counties": LOCATION_COUNTIES,
    "observations": OBSERVATIONS,
    "daily_aggregates": DAILY_AGGREGATES,
    "forecasts": FORECASTS,
    "alert_state": ALERT_STATE,
    "current_payloads": CURRENT_PAYLOADS,
    "historical_payloads": HISTORICAL_PAYLOADS,
    "alert_outbox": ALERT_OUTBOX,
    "payload_ledger": PAYLOAD_LEDGER,
    "ingest_counts": INGEST_COUNTS,
    "alert_log": ALERT_LOG,
    "daily_window": DAILY_WINDOW,
    "quarantine": QUARANTINE,
    "feed_counts": FEED_COUNTS,
}

# The five stored tables the application maintains.
STORED_TABLES = ["locations", "observations", "daily_aggregates", "forecasts", "alert_state"]

# Keys (logical uniqueness) of the stored tables.
TABLE_KEYS = {
    "locations": ["id"],
    "observations": ["location_id", "timestamp_utc", "pollutant"],
    "daily_aggregates": ["location_id", "date"],
    "forecasts": ["location_id", "target_date", "model_name"],
    "alert_state": ["location_id"],
}

# Columns the stored tables declare NOT NULL.
NOT_NULL_COLUMNS = {
    "locations": ["name"],
    "observations": ["location_id", "timestamp_utc", "aqi"],
    "daily_aggregates": ["location_id", "date", "is_interpolated"],
    "forecasts": ["location_id", "target_date", "forecast_aqi", "created_at"],
    "alert_state": ["location_id", "in_alert"],
}
