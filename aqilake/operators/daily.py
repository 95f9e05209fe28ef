"""Daily roll-up of readings and the merge rules of the daily table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqilake.functions import ts_literal, utc_date
from aqilake.functions.timefmt import as_datetime
from aqilake.operators.ingest import readings_for_rollup

DAILY_KEY = ["location_id", "date"]
MEASURES = ["max_aqi", "mean_aqi", "min_aqi"]


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Max, mean and min index per location and UTC day, across all pollutants.

    ``readings`` needs ``location_id``, ``timestamp_utc`` and ``aqi``; each
    reading weighs the same.
    """
    return readings.groupBy("location_id", utc_date("timestamp_utc").alias("date")).agg(
        F.max("aqi").alias("max_aqi"),
        F.avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"),
    )


def daily_aggregates(obs: DataFrame) -> DataFrame:
    """Daily roll-up of stored observations reduced to their first arrivals."""
    return daily_rollup(readings_for_rollup(obs))


def observations_on_days(obs: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored readings of the (location, date) pairs in ``touched``.

    The span of the touched dates becomes a literal time filter first, so
    the scan skips files and row groups outside it; only then are the
    readings matched to their exact location-days.  ``touched`` is small
    (distinct location-days), and its span is read with one aggregate.
    """
    low, high = touched.agg(F.min("date"), F.max("date")).first()
    if low is None:
        return obs.limit(0)
    start = dt.datetime.combine(low, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(high, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    ts = F.col("timestamp_utc")
    bounded = obs.filter((ts >= ts_literal(start)) & (ts < ts_literal(end)))
    with_day = bounded.withColumn("_day", utc_date("timestamp_utc"))
    keys = touched.select("location_id", F.col("date").alias("_day"))
    return with_day.join(keys, ["location_id", "_day"], "left_semi").drop("_day")


def recent_cutoff(as_of: dt.datetime | str, days: int = 2, align_to_day: bool = False) -> dt.datetime:
    """``as_of`` minus ``days``; with ``align_to_day`` the midnight UTC starting that day."""
    cutoff = as_datetime(as_of) - dt.timedelta(days=days)
    if align_to_day:
        cutoff = cutoff.replace(hour=0, minute=0, second=0, microsecond=0)
    return cutoff


def recent_observations(
    obs: DataFrame, as_of: dt.datetime | str, days: int = 2, align_to_day: bool = False
) -> DataFrame:
    """Readings at or after the cutoff; there is no upper bound.

    By default the cutoff is an instant, so a day cut by it is later
    re-aggregated from its remaining hours only; ``align_to_day`` moves the
    cutoff to the start of that day.
    """
    cutoff = recent_cutoff(as_of, days, align_to_day)
    return obs.filter(F.col("timestamp_utc") >= ts_literal(cutoff))


def ensure_interpolated_flag(daily: DataFrame) -> DataFrame:
    """Daily rows with an explicit flag: a null or missing flag becomes false."""
    flag = F.coalesce(F.col("is_interpolated"), F.lit(False)) if "is_interpolated" in daily.columns else F.lit(False)
    return daily.select(*DAILY_KEY, *MEASURES, flag.alias("is_interpolated"))


def real_days(daily: DataFrame) -> DataFrame:
    """Rows that are measurements, not estimates (a null flag counts as real)."""
    flagged = ensure_interpolated_flag(daily)
    return flagged.filter(~F.col("is_interpolated")).select(*DAILY_KEY, *MEASURES)


def upsert_daily(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh aggregates replace stored rows on (location, date) and clear the flag."""
    stored = ensure_interpolated_flag(existing)
    new = fresh.select(*DAILY_KEY, *MEASURES, F.lit(False).alias("is_interpolated"))
    kept = stored.join(new.select(*DAILY_KEY), DAILY_KEY, "left_anti")
    return kept.unionByName(new)


def insert_missing_days(existing: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add estimates only where no row of any kind exists; nothing is overwritten."""
    stored = ensure_interpolated_flag(existing)
    new = estimates.join(stored.select(*DAILY_KEY), DAILY_KEY, "left_anti")
    return stored.unionByName(new.select(*stored.columns))
