"""The alert state machine as keyed stream state over arriving forecasts.

Forecasts of one model are grouped by location with
``applyInPandasWithState``; the state of a location is whether it is
alerting, since when, and the last target date applied.  A forecast whose
target date is not after the last one applied is ignored, so replays and
stale arrivals change nothing.  Only alerts and all-clears are emitted.  Each
micro-batch writes its events and their outbox messages under its own name, so
one that is repeated after a restart replaces its rows instead of adding them.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aqilake import schemas
from aqilake.operators.alerts import EVENT_ALERT, EVENT_ALL_CLEAR, THRESHOLD, alert_messages, new_messages
from aqilake.operators.models import FOREST_MODEL_NAME
from aqilake.sources import Warehouse
from aqilake.sources.tables import empty_frame, read_parquet, stream_reader

EVENT_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("forecast_aqi", T.IntegerType()),
    T.StructField("event", T.StringType()),
    T.StructField("alert_started_at", T.TimestampType()),
])
STATE_SCHEMA = "in_alert boolean, started_micros long, last_day int"

_EPOCH = pd.Timestamp("1970-01-01")

# Ship the state function by value, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class AlertStreamResult:
    events: DataFrame


def _days(dates: pd.Series) -> np.ndarray:
    return ((pd.to_datetime(dates) - _EPOCH) // pd.Timedelta(days=1)).to_numpy(dtype="int64")


def _micros(ts: pd.Series) -> np.ndarray:
    values = pd.to_datetime(ts)
    if getattr(values.dt, "tz", None) is not None:
        values = values.dt.tz_convert("UTC").dt.tz_localize(None)
    return ((values - _EPOCH) // pd.Timedelta(microseconds=1)).to_numpy(dtype="int64")


def step_location(threshold: int):
    """The per-location state function for ``applyInPandasWithState``."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            in_alert, started, last_day = state.get
        else:
            in_alert, started, last_day = False, None, None
        rows = rows.assign(_day=_days(rows["target_date"])).sort_values("_day", kind="stable")
        rows = rows.drop_duplicates("_day", keep="first")
        if last_day is not None:
            rows = rows[rows["_day"] > last_day]
        if rows.empty:
            return
        now = (rows["forecast_aqi"].to_numpy() >= threshold)
        was = np.concatenate([[bool(in_alert)], now[:-1]])
        raised = ~was & now
        cleared = was & ~now
        created = _micros(rows["created_at"])
        # Start time in force at each row: the latest raising row's created_at,
        # or the carried state before the first raise in this batch.
        start_vals = pd.Series(np.where(raised, created, np.nan), dtype="float64").ffill()
        carried = float(started) if (started is not None and in_alert) else np.nan
        start_vals = start_vals.fillna(carried).to_numpy()
        emit = raised | cleared
        out = rows.loc[emit, ["target_date", "forecast_aqi"]].copy()
        out.insert(0, "location_id", key[0])
        out["event"] = np.where(raised[emit], EVENT_ALERT, EVENT_ALL_CLEAR)
        started_out = pd.to_datetime(
            np.where(raised[emit], created[emit], 0).astype("int64"), unit="us"
        )
        out["alert_started_at"] = pd.Series(started_out, index=out.index).where(raised[emit], pd.NaT)
        final_now = bool(now[-1])
        final_start = start_vals[-1]
        state.update((
            final_now,
            int(final_start) if final_now and not np.isnan(final_start) else None,
            int(rows["_day"].iloc[-1]),
        ))
        if not out.empty:
            yield out

    return step


def alert_events(forecast_stream: DataFrame, threshold: int = THRESHOLD,
                 model_name: str = FOREST_MODEL_NAME) -> DataFrame:
    """Alert and all-clear events of a forecast stream, one model only."""
    rows = forecast_stream.filter(F.col("model_name") == F.lit(model_name)).select(
        "location_id", "target_date", "forecast_aqi", "created_at"
    )
    return rows.groupBy("location_id").applyInPandasWithState(
        step_location(threshold), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_alert_stream(store: Warehouse, forecasts_path: str, checkpoint: str | None = None,
                     output: str | None = None, threshold: int = THRESHOLD,
                     model_name: str = FOREST_MODEL_NAME,
                     max_files_per_trigger: int | None = None) -> AlertStreamResult:
    """Drain the forecast stream through the state machine; return all events so far.

    Every event of a known location also puts one message into the outbox, dated by
    the start of the day that its forecast is for.
    Calling it again with the same checkpoint resumes with the saved state.
    """
    spark = store.spark
    checkpoint = checkpoint or f"{store.folder}/_checkpoints/alerts"
    output = output or f"{store.folder}/alert_events"
    stream = stream_reader(spark, forecasts_path, schemas.FORECASTS, max_files_per_trigger)
    tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def process(events: DataFrame, batch_id: int) -> None:
        batch = f"alerts-{tag}-{batch_id:010d}"
        path = f"{output}/batch={batch}"
        events.write.mode("overwrite").parquet(path)
        written = spark.read.schema(EVENT_SCHEMA).parquet(path)
        day = F.col("target_date").cast("timestamp")
        messages = alert_messages(written, store.read("locations"), day, threshold)
        store.append("alert_outbox", store.stage(new_messages(messages, store.read("alert_outbox")), "messages"))

    query = (alert_events(stream, threshold, model_name).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    events = read_parquet(spark, output, EVENT_SCHEMA)
    return AlertStreamResult(events if events is not None else empty_frame(spark, EVENT_SCHEMA))
