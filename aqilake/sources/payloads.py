"""Landed feed responses to one row per record.

Bodies are parsed once into a VARIANT on the executors; malformed text
(empty, truncated, HTML) parses to null and yields no record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqilake.functions import body_records, get_int, get_string, is_json, list_field, to_compact_json
from aqilake.session import apply_job_settings

# What is kept of a record that is too large to be held whole.
CURRENT_FIELDS = ["DateObserved", "HourObserved", "LocalTimeZone", "ReportingArea", "StateCode", "Latitude", "Longitude",
                  "ParameterName", "AQI", "Category"]
HISTORICAL_FIELDS = ["state_code", "county_code", "site_number", "parameter_code", "parameter", "sample_duration_code",
                     "date_local", "units_of_measure", "arithmetic_mean", "aqi", "local_site_name"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Drop payloads that landed twice (same ``payload_id``, identical row)."""
    return payloads.dropDuplicates(["payload_id"])


def current_records(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Current-feed bodies to ``(payload_id, location_id, fetched_at, record_index, record)``.

    ``record`` stays a VARIANT so later steps read fields without parsing
    the text again.  A list body gives its elements in order, any other JSON
    value except null gives itself as record 0.

    ``dedupe=False`` skips dropping payloads that landed twice, which costs a
    shuffle of the raw bodies; callers that reduce records per key anyway
    (the insert rule) collapse the identical copies there.
    """
    apply_job_settings(payloads.sparkSession)
    source = distinct_payloads(payloads) if dedupe else payloads
    return source.select(
        "payload_id",
        "location_id",
        "fetched_at",
        F.posexplode(body_records("body", CURRENT_FIELDS)).alias("record_index", "record"),
    )


def parse_current_payloads(payloads: DataFrame) -> DataFrame:
    """One row per current-feed record, re-serialised as compact JSON."""
    return current_records(payloads).select(
        "payload_id", "location_id", "fetched_at", "record_index",
        to_compact_json("record").alias("record"),
    )


def historical_records(payloads: DataFrame) -> DataFrame:
    """Historical envelopes to one VARIANT row per element of their ``Data`` list."""
    apply_job_settings(payloads.sparkSession)
    return payloads.select(
        "request_id",
        "location_id",
        F.posexplode(list_field("body", "Data", HISTORICAL_FIELDS)).alias("record_index", "record"),
    )


def parse_historical_payloads(payloads: DataFrame) -> DataFrame:
    """One typed row per historical record, values taken as given."""
    r = F.col("record")
    return historical_records(payloads).select(
        "request_id",
        "location_id",
        "record_index",
        get_string(r, "$.date_local").alias("date_local"),
        get_string(r, "$.parameter_code").alias("parameter_code"),
        get_string(r, "$.parameter").alias("parameter"),
        get_string(r, "$.sample_duration_code").alias("sample_duration_code"),
        get_int(r, "$.aqi").alias("aqi"),
        to_compact_json(r).alias("raw_json"),
    )


def unreadable_payloads(payloads: DataFrame, key: str, feed: str) -> DataFrame:
    """Bodies that are not JSON, once each, with their feed and id."""
    apply_job_settings(payloads.sparkSession)
    return payloads.filter(~is_json("body")).groupBy(F.lit(feed).alias("feed"), F.col(key).alias("source_id")).agg(
        F.any_value("location_id").alias("location_id"), F.any_value("body").alias("body"))
