"""Continuous daily roll-ups of arriving readings.

Two forms:

* :func:`run_daily_stream` keeps the stored daily table up to date.  The observation table is
  read as a file stream.  Each micro-batch collects the distinct (location, UTC day) pairs
  it touches, re-aggregates those days from the stored observations (first arrivals only,
  all pollutants) and replaces their rows.  A late reading, however old, re-aggregates
  its whole day, and a repeated micro-batch computes the same days again.

* :func:`run_window_stream` needs no stored readings.  It rolls landed payloads up by itself,
  with the readings of each open day as keyed stream state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aqilake import schemas
from aqilake.functions import utc_date, utc_midnight
from aqilake.operators import daily, ingest
from aqilake.plans.jobs import merge_daily, readings_on_days
from aqilake.sources import Warehouse, current_records
from aqilake.sources.tables import stream_reader

# Ship the state function by value, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class DailyStreamResult:
    daily: DataFrame


def refresh_batch(store: Warehouse, readings: DataFrame) -> None:
    """Re-aggregate and replace the days that one micro-batch of readings touches."""
    touched = store.stage(
        readings.select("location_id", utc_date("timestamp_utc").alias("date")).distinct(), "touched"
    )
    merge_daily(store, store.stage(daily.daily_aggregates(readings_on_days(store, touched)), "fresh"))


def run_daily_stream(store: Warehouse, observations_path: str, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DailyStreamResult:
    """Drain the observation stream into the daily table; return the table."""
    checkpoint = checkpoint or f"{store.folder}/_checkpoints/daily"
    stream = stream_reader(store.spark, observations_path, schemas.OBSERVATIONS, max_files_per_trigger)
    query = (stream.select("location_id", "timestamp_utc").writeStream
             .foreachBatch(lambda batch_df, batch_id: refresh_batch(store, batch_df))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return DailyStreamResult(daily.ensure_interpolated_flag(store.read("daily_aggregates")))


WINDOW_ROW = "location_id bigint, date date, max_aqi int, mean_aqi double, min_aqi int"
WINDOW_STATE = "slots array<string>, ids array<bigint>, aqis array<int>"


def roll_up_day(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add readings to one location's day and give its row; forget the day once no payload can change it.

    The state holds the first reading of each hour and pollutant by id, in whatever
    order they come.
    """
    if state.hasTimedOut:
        state.remove()
        return
    known = dict(zip(("slot", "id", "aqi"), state.get)) if state.exists else {"slot": [], "id": [], "aqi": []}
    new = pd.concat(list(batches), ignore_index=True)
    both = pd.concat([pd.DataFrame(known).astype({"id": "int64", "aqi": "int64"}), new[["slot", "id", "aqi"]]], ignore_index=True)
    first = both.sort_values("id", kind="stable").drop_duplicates("slot")
    state.update((first["slot"].tolist(), first["id"].tolist(), first["aqi"].tolist()))
    state.setTimeoutTimestamp(int(new["closes"].iloc[0]))
    aqi = first["aqi"]
    yield pd.DataFrame({"location_id": [key[0]], "date": [key[1]], "max_aqi": [aqi.max()], "mean_aqi": [aqi.mean()],
                        "min_aqi": [aqi.min()]})


def windowed_daily(payload_stream: DataFrame, locations: DataFrame, lateness_days: int = 2,
                   disorder: str = "1 day") -> DataFrame:
    """Rows of changed days from a stream of payloads.

    A record counts if its own payload was fetched before ``lateness_days`` after the end of the
    reading's day, however far other readings have advanced.  A day is forgotten when the
    newest fetch is past that time by more than ``disorder``, within which payloads may
    arrive out of order.
    """
    records = current_records(payload_stream.withWatermark("fetched_at", disorder), dedupe=False)
    readings = ingest.known_locations(ingest.normalize_current(records, "fetched_at"), locations)
    date = utc_date("timestamp_utc")
    closes = F.unix_seconds(utc_midnight(F.date_add(date, 1 + lateness_days)))
    pollutant = F.coalesce(F.concat(F.lit("p"), "pollutant"), F.concat(F.lit("#"), F.col("id").cast("string")))
    counted = readings.filter(F.col("aqi").isNotNull() & (F.col("fetched_at") < F.timestamp_seconds(closes))).withColumn(
        "id", ingest.reading_id("current", "payload_id"))
    slots = counted.select(
        "location_id", date.alias("date"), F.concat(F.unix_seconds("timestamp_utc").cast("string"), pollutant).alias("slot"), "id",
        F.col("aqi").cast("bigint").alias("aqi"), (closes * 1000).alias("closes"), "fetched_at")
    return slots.groupBy("location_id", "date").applyInPandasWithState(
        roll_up_day, WINDOW_ROW, WINDOW_STATE, "update", GroupStateTimeout.EventTimeTimeout)


def replace_window_days(store: Warehouse, fresh: DataFrame) -> None:
    """Replace the rows of one micro-batch's days; repeating it gives the same rows."""
    fresh = store.stage(fresh, "window-days")
    stored = store.read("daily_window").join(fresh.select("date").distinct(), "date", "left_semi")
    kept = stored.join(fresh, daily.DAILY_KEY, "left_anti")
    store.replace_dates("daily_window", kept.unionByName(fresh))


def run_window_stream(store: Warehouse, payload_path: str, checkpoint: str | None = None, lateness_days: int = 2,
                      disorder: str = "1 day", max_files_per_trigger: int | None = None) -> DailyStreamResult:
    """Drain the payload stream through the windowed roll-up; return all days so far.

    Calling it again with the same checkpoint resumes with the open days.
    """
    checkpoint = checkpoint or f"{store.folder}/_checkpoints/daily-window"
    stream = stream_reader(store.spark, payload_path, schemas.CURRENT_PAYLOADS, max_files_per_trigger)
    query = (windowed_daily(stream, store.read("locations"), lateness_days, disorder).writeStream.outputMode("update")
             .foreachBatch(lambda rows, number: replace_window_days(store, rows))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return DailyStreamResult(store.read("daily_window"))
