"""Data-quality audits: constraints, counts, coverage and the backfill work list.

The location-by-day calendar is generated per location row
(``explode(sequence(start, end))``), so it grows with the locations table and
never needs a cartesian join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqilake import schemas
from aqilake.functions import aqi_category, compact_day, parameter_code
from aqilake.operators.daily import DAILY_KEY, ensure_interpolated_flag

DEFAULT_START = dt.date(2025, 12, 10)
DEFAULT_END = dt.date(2026, 5, 16)


def table_counts(tables: Mapping[str, DataFrame],
                 names: Sequence[str] = ("daily_aggregates", "observations", "locations")) -> DataFrame:
    """Row counts of stored tables, repeated rows and rows with nulls included."""
    parts = [tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_ranges(obs: DataFrame, daily: DataFrame) -> DataFrame:
    """Earliest and latest reading time and daily date, in one row."""
    a = obs.agg(F.min("timestamp_utc").alias("earliest_reading"), F.max("timestamp_utc").alias("latest_reading"))
    b = daily.agg(F.min("date").alias("earliest_date"), F.max("date").alias("latest_date"))
    both = a.unionByName(b, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in
                      ["earliest_reading", "latest_reading", "earliest_date", "latest_date"]])


def _named_obs(obs: DataFrame, locations: DataFrame) -> DataFrame:
    return obs.join(locations.select(F.col("id").alias("location_id"), "name"), "location_id")


def observations_per_location(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored readings per location name, largest first.

    Readings are counted per location id first (combined map-side), so the
    join to names sees one row per location, not per reading.
    """
    per_id = obs.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    named = _named_obs(per_id, locations)
    return named.groupBy("name").agg(F.sum("n").cast("long").alias("observation_count")).orderBy(
        F.desc("observation_count")
    )


def pollutant_counts(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored readings per location name and pollutant (null is its own group)."""
    per_id = obs.groupBy("location_id", "pollutant").agg(F.count(F.lit(1)).alias("n"))
    named = _named_obs(per_id, locations)
    return named.groupBy("name", "pollutant").agg(F.sum("n").cast("long").alias("count"))


def location_pollutants(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (location, pollutant) of known locations, with the name."""
    distinct = obs.select("location_id", "pollutant").distinct()
    named = _named_obs(distinct, locations)
    return named.select(F.col("location_id").alias("id"), "name", "pollutant")


def location_params(pollutants: DataFrame) -> DataFrame:
    """Sorted historical-feed parameter codes per location; unmapped pollutants skipped.

    ``pollutants`` is :func:`location_pollutants` output; the list per
    location is bounded by the number of mapped codes.
    """
    coded = pollutants.select(F.col("id").alias("location_id"), parameter_code("pollutant").alias("code"))
    return coded.filter(F.col("code").isNotNull()).groupBy("location_id").agg(
        F.sort_array(F.collect_set("code")).alias("param_codes")
    )


def observation_categories(obs: DataFrame) -> DataFrame:
    """Each reading's category recomputed from its index, and whether the stored one disagrees."""
    expected = aqi_category("aqi")
    mismatch = F.col("category").isNotNull() & ~F.col("category").eqNullSafe(expected)
    return obs.select("id", "aqi", "category", expected.alias("expected_category"),
                      F.coalesce(mismatch, F.lit(False)).alias("mismatch"))


def _calendar(locations: DataFrame, start, end) -> DataFrame:
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    return locations.select(F.col("id").alias("location_id"), "name", days.alias("date"))


def _within(daily: DataFrame, start, end) -> DataFrame:
    """Keys of the daily rows in the range; the filter reaches the scan."""
    return daily.filter(F.col("date").between(F.lit(start), F.lit(end))).select(*DAILY_KEY)


def coverage_grid(daily: DataFrame, locations: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every location and day of the range, ``has_data`` 1 when a daily row exists."""
    present = _within(daily, start, end).distinct().withColumn("_present", F.lit(1))
    grid = _calendar(locations, start, end).join(present, DAILY_KEY, "left")
    return grid.select("location_id", "name", "date",
                       F.coalesce("_present", F.lit(0)).cast("int").alias("has_data"))


def missing_dates(daily: DataFrame, locations: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Location-days of the range with no daily row at all (an estimate counts as present)."""
    return _calendar(locations, start, end).join(_within(daily, start, end), DAILY_KEY, "left_anti").select(
        "location_id", "name", "date"
    )


def missing_day_counts(missing: DataFrame) -> DataFrame:
    """Missing days per location name; complete locations are absent."""
    return missing.groupBy("name").agg(F.count(F.lit(1)).alias("missing_days")).orderBy(F.desc("missing_days"))


def missing_days_by_location(missing: DataFrame) -> DataFrame:
    """Missing days per location; locations that share a name stay apart."""
    return missing.groupBy("location_id", "name").agg(F.count(F.lit(1)).alias("missing_days"))


def coverage_matrix(daily: DataFrame, locations: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``has_data`` of every location name: 1 or 0 for each day of the range, in date order."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))
    known = locations.select(F.col("id").alias("location_id"), "name").distinct()
    seen = known.join(_within(daily, start, end), "location_id").groupBy("name").agg(F.collect_set("date").alias("dates"))
    marks = F.transform(days, lambda day: F.coalesce(F.array_contains("dates", day), F.lit(False)).cast("int"))
    return locations.select("name").distinct().join(seen, "name", "left").select("name", marks.alias("has_data"))


def coverage_pivot(grid: DataFrame, names: Sequence[str]) -> DataFrame:
    """Date-by-name presence matrix for an explicit, bounded list of names."""
    return grid.groupBy("date").pivot("name", list(names)).agg(F.max("has_data")).orderBy("date")


def backfill_requests(missing: DataFrame, params: DataFrame, counties: DataFrame) -> DataFrame:
    """The historical-feed work list: missing day x the location's parameter codes.

    Locations without a code or a county row produce nothing.
    """
    codes = params.select("location_id", F.explode("param_codes").alias("param_code"))
    county = counties.select("location_id", "state_code", "county_code")
    rows = missing.select("location_id", "date").join(codes, "location_id").join(county, "location_id")
    day = compact_day("date")
    return rows.select("location_id", "date", "param_code", "state_code", "county_code",
                       day.alias("bdate"), day.alias("edate"))


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per stored table and rule: not-null, unique key and foreign key.

    Unique-key violations are rows beyond the first per key; a key with a
    null part never collides.  Foreign keys count rows whose non-null
    ``location_id`` is not a location id.  Every rule appears, even at 0.
    """
    parts = []
    location_ids = tables["locations"].select(F.col("id").alias("location_id")).distinct()
    for name in schemas.STORED_TABLES:
        df = tables[name]
        nulls = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in schemas.NOT_NULL_COLUMNS[name]]
        key = schemas.TABLE_KEYS[name]
        full_key = F.lit(True)
        for c in key:
            full_key = full_key & F.col(c).isNotNull()
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *nulls)
        rules = per_key.agg(
            F.sum(F.when(full_key, F.col("_n") - 1).otherwise(0)).alias("unique"),
            *[F.sum(F.col(f"`not_null:{c}`")).alias(f"not_null:{c}") for c in schemas.NOT_NULL_COLUMNS[name]],
        )
        cols = [f"not_null:{c}" for c in schemas.NOT_NULL_COLUMNS[name]] + ["unique"]
        stacked = rules.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("rule"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("violations"))
            for c in cols
        ])).alias("r")).select(F.lit(name).alias("table_name"), "r.rule", "r.violations")
        parts.append(stacked)
        if name != "locations":
            per_loc = df.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(
                F.count(F.lit(1)).alias("_n")
            )
            orphans = per_loc.join(location_ids, "location_id", "left_anti").agg(
                F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"),
            )
            parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnose_missing_days(daily: DataFrame, locations: DataFrame, stored: DataFrame, usable: DataFrame, landed: DataFrame,
                          start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """How far the data of each location-day without a measured row got.

    ``stored`` (readings), ``usable`` (what both feeds' bodies give) and ``landed`` (bodies of any kind) have
    ``location_id`` and ``date``.  The first of them that has the day tells which repair is due.
    """
    steps = ["not_aggregated", "not_ingested", "no_usable_data"]
    reached = reduce(DataFrame.unionByName, (
        found.select("location_id", "date", F.lit(k).alias("step")) for k, found in enumerate((stored, usable, landed))))
    first = reached.groupBy("location_id", "date").agg(F.min("step").alias("step"))
    key = ["location_id", "date"]
    flagged = ensure_interpolated_flag(daily)
    missing = missing_dates(flagged.filter(~F.col("is_interpolated")), locations, start, end).select(*key)
    estimates = flagged.filter("is_interpolated").select(*key, F.lit(True).alias("estimated"))
    status = F.coalesce(F.try_element_at(F.array(*map(F.lit, steps)), F.col("step") + 1), F.lit("never_fetched"))
    return missing.join(estimates, key, "left").join(first, key, "left").select(
        *key, F.coalesce("estimated", F.lit(False)).alias("estimated"), status.alias("status"))
