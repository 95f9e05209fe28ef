"""Merge rules of the forecast and location tables (set-based upserts)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqilake import schemas
from aqilake.functions import ts_literal

FORECAST_KEY = ["location_id", "target_date", "model_name"]


def upsert_forecasts(existing: DataFrame, new: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rewrite ``forecast_aqi`` on a key match and keep the first ``created_at``.

    Unmatched new rows are added with ``created_at = as_of``.  A null model
    name never matches, so such stored rows stay as they are.
    """
    fresh = new.select(*FORECAST_KEY, F.col("forecast_aqi").alias("_new_aqi"))
    stored = existing.join(fresh, FORECAST_KEY, "left")
    updated = stored.select(
        *FORECAST_KEY,
        F.coalesce("_new_aqi", "forecast_aqi").alias("forecast_aqi"),
        "created_at",
    )
    added = new.join(existing.select(*FORECAST_KEY), FORECAST_KEY, "left_anti").select(
        *FORECAST_KEY, "forecast_aqi", ts_literal(as_of).alias("created_at")
    )
    cols = [f.name for f in schemas.FORECASTS.fields]
    return updated.select(*cols).unionByName(added.select(*cols))


def seed_frame(spark: SparkSession, seeds: Sequence[tuple]) -> DataFrame:
    """Seed rows ``(id, name, latitude, longitude)`` with their list position."""
    rows = [(int(s[0]), s[1], s[2], s[3], i) for i, s in enumerate(seeds)]
    return spark.createDataFrame(rows, "id bigint, name string, latitude double, longitude double, _pos int")


def new_locations(existing: DataFrame, seeds: DataFrame) -> DataFrame:
    """The seeds whose id is not stored; a repeated seed id uses its first entry."""
    first = seeds.groupBy("id").agg(F.min(F.struct("_pos", "name", "latitude", "longitude")).alias("s"))
    return first.select("id", "s.name", "s.latitude", "s.longitude").join(existing.select("id"), "id", "left_anti")


def replaced_ids(locations: DataFrame) -> DataFrame:
    """Locations that repeat a place of the same name under a new id, with the id that stays.

    Names are compared in lower case, without surrounding spaces.
    """
    place = F.lower(F.trim("name"))
    first = locations.groupBy(place.alias("_place")).agg(F.min("id").alias("kept_id"))
    return locations.select("id", place.alias("_place")).join(first, "_place").filter("id <> kept_id").select(
        F.col("id").alias("replaced_id"), "kept_id")


def fold_locations(rows: DataFrame, replaced: DataFrame, key: Sequence[str], *preferred: Column, nullable: str | None = None) -> DataFrame:
    """Rows under the ids that stay, one for each ``key``.

    Of several rows the first in ``preferred`` order stays, then the one with the smallest former
    location id.  Rows whose ``nullable`` column is null all stay.
    """
    joined = rows.join(replaced, F.col("location_id") == F.col("replaced_id"), "left").select(
        F.coalesce("kept_id", "location_id").alias("_kept"), rows["*"])
    alone = F.when(F.col(nullable).isNull(), F.monotonically_increasing_id()) if nullable else F.lit(None).cast("bigint")
    order = F.struct(*(p.alias(f"_p{k}") for k, p in enumerate(preferred)), "location_id", F.struct(*rows.columns).alias("row"))
    others = [c for c in key if c != "location_id"]
    first = joined.groupBy("_kept", *others, alone.alias("_alone")).agg(F.min(order).alias("_first"))
    return first.select(*(F.col("_kept").alias(c) if c == "location_id" else F.col(f"_first.row.{c}").alias(c) for c in rows.columns))
