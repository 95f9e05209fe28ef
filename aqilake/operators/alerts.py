"""The per-location alert state machine, its outbox and its batch replay.

States and events (``now`` = forecast at or above the threshold):

=============  =====  ==========  ========  =======================================
was alerting   now    event       in_alert  alert_started_at
=============  =====  ==========  ========  =======================================
no / no row    no     none        false     null
no / no row    yes    alert       true      as_of
yes            yes    none        true      stored start, or as_of when it is null
yes            no     all_clear   false     null
=============  =====  ==========  ========  =======================================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqilake.functions import ts_literal
from aqilake.operators.models import FOREST_MODEL_NAME

THRESHOLD = 100

EVENT_ALERT = "alert"
EVENT_ALL_CLEAR = "all_clear"
EVENT_NONE = "none"


def _event(was: Column, now: Column) -> Column:
    return (
        F.when(~was & now, F.lit(EVENT_ALERT))
        .when(was & ~now, F.lit(EVENT_ALL_CLEAR))
        .otherwise(F.lit(EVENT_NONE))
    )


def latest_model_forecasts(forecasts: DataFrame, model_name: str = FOREST_MODEL_NAME) -> DataFrame:
    """Each location's forecast of one model at its greatest target date.

    A ``max_by`` aggregation: combined map-side, one shuffle on location.
    """
    rows = forecasts.filter(F.col("model_name") == F.lit(model_name))
    latest = rows.groupBy("location_id").agg(
        F.max_by(F.struct("target_date", "forecast_aqi", "created_at"),
                 F.struct("target_date", "forecast_aqi")).alias("f")
    )
    return latest.select("location_id", "f.target_date", "f.forecast_aqi", "f.created_at")


def alert_transitions(current: DataFrame, state: DataFrame, as_of: dt.datetime | str,
                      threshold: int = THRESHOLD) -> DataFrame:
    """One step of the state machine for each location with a current forecast.

    ``current`` has ``location_id``, ``target_date`` and ``forecast_aqi``.
    """
    prev = state.select("location_id", F.col("in_alert").alias("_was"),
                        F.col("alert_started_at").alias("_started"))
    joined = current.join(prev, "location_id", "left")
    was = F.coalesce(F.col("_was"), F.lit(False))
    now = F.col("forecast_aqi") >= F.lit(threshold)
    at = ts_literal(as_of)
    started = (
        F.when(~was & now, at)
        .when(was & now, F.coalesce(F.col("_started"), at))
    )
    return joined.select(
        "location_id",
        "target_date",
        "forecast_aqi",
        _event(was, now).alias("event"),
        now.alias("in_alert"),
        started.alias("alert_started_at"),
        F.col("forecast_aqi").alias("last_forecast_aqi"),
    )


STATE_COLUMNS = ["location_id", "in_alert", "alert_started_at", "last_forecast_aqi"]


def state_changes(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """The states after a step that differ from the stored ones; other locations are untouched."""
    return transitions.select(*STATE_COLUMNS).exceptAll(state.select(*STATE_COLUMNS))


def latest_alert_state(initial: DataFrame, log: DataFrame) -> DataFrame:
    """Each location's last logged state, or its initial one if it has none."""
    start = F.to_timestamp(F.lit("0001-01-01 00:00:00"))
    states = initial.select(*STATE_COLUMNS, start.alias("logged_at")).unionByName(log)
    latest = states.groupBy("location_id").agg(F.max_by(F.struct(*STATE_COLUMNS), "logged_at").alias("s"))
    return latest.select("s.*")


def alert_messages(transitions: DataFrame, locations: DataFrame, as_of: dt.datetime | str | Column,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Outbox rows for every alert and all-clear, keyed by (location, as_of, event).

    ``as_of`` is the time of the step, or a column where each event has its own.
    """
    names = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    events = transitions.filter(F.col("event").isin(EVENT_ALERT, EVENT_ALL_CLEAR)).join(names, "location_id")
    day = F.date_format("target_date", "yyyy-MM-dd")
    is_alert = F.col("event") == EVENT_ALERT
    subject = F.when(
        is_alert, F.format_string("Air quality alert: %s forecast AQI %d", "location_name", "forecast_aqi")
    ).otherwise(F.format_string("Air quality all clear: %s", "location_name"))
    body = F.when(
        is_alert,
        F.format_string(
            "The forecast air quality index for %s on %s is %d, at or above the alert threshold of %d.",
            "location_name", day, "forecast_aqi", F.lit(threshold),
        ),
    ).otherwise(
        F.format_string(
            "The forecast air quality index for %s on %s is %d, back below the alert threshold of %d.",
            "location_name", day, "forecast_aqi", F.lit(threshold),
        )
    )
    return events.select(
        "location_id",
        (as_of if isinstance(as_of, Column) else ts_literal(as_of)).alias("as_of"),
        "event",
        "location_name",
        "forecast_aqi",
        "target_date",
        F.lit(threshold).alias("threshold"),
        subject.alias("subject"),
        body.alias("body"),
    )


def new_messages(messages: DataFrame, outbox: DataFrame) -> DataFrame:
    """Messages whose key is not in the outbox yet, so a retried run sends nothing twice."""
    key = ["location_id", "as_of", "event"]
    return messages.join(outbox.select(*key), key, "left_anti")


def alert_history(forecasts: DataFrame, threshold: int = THRESHOLD,
                  model_name: str = FOREST_MODEL_NAME) -> DataFrame:
    """Replay the state machine over each location's whole series of one model.

    ``alert_started_at`` is the ``created_at`` of the row that raised the
    current alert.  One window per location, ordered by target date.
    """
    w = Window.partitionBy("location_id").orderBy("target_date")
    rows = forecasts.filter(F.col("model_name") == F.lit(model_name))
    now = F.col("forecast_aqi") >= F.lit(threshold)
    flagged = rows.select("location_id", "target_date", "forecast_aqi", "created_at", now.alias("in_alert"))
    was = F.coalesce(F.lag("in_alert", 1).over(w), F.lit(False))
    evented = flagged.withColumn("event", _event(was, F.col("in_alert")))
    raised = F.last(F.when(F.col("event") == EVENT_ALERT, F.col("created_at")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    return evented.select(
        "location_id", "target_date", "forecast_aqi", "event", "in_alert",
        F.when(F.col("in_alert"), raised).alias("alert_started_at"),
    )


def alert_episodes(forecasts: DataFrame, daily: DataFrame, threshold: int = THRESHOLD,
                   model_name: str = FOREST_MODEL_NAME) -> DataFrame:
    """Each unbroken run of alerting forecasts, with how many of its measured days reached the threshold.

    Of several forecasts for one date the highest counts. Dates without a
    forecast don't break a run.
    """
    rows = forecasts.filter(F.col("model_name") == model_name).groupBy("location_id", "target_date").agg(
        F.max("forecast_aqi").alias("forecast_aqi"))
    w = Window.partitionBy("location_id").orderBy("target_date")
    calm = (F.col("forecast_aqi") < threshold).cast("int")
    runs = rows.select("*", F.sum(calm).over(w).alias("run"), F.lead("target_date").over(w).isNull().alias("newest"))
    episodes = runs.filter(F.col("forecast_aqi") >= threshold).groupBy("location_id", "run").agg(
        F.min("target_date").alias("start_date"), F.max("target_date").alias("end_date"),
        F.max("newest").alias("ongoing"), F.max("forecast_aqi").alias("peak_forecast"))
    real = daily.filter(~F.coalesce("is_interpolated", F.lit(False)) & F.col("max_aqi").isNotNull())
    days = episodes.join(real.select("location_id", "date", "max_aqi"), "location_id").filter(
        F.col("date").between(F.col("start_date"), F.col("end_date")))
    measured = days.groupBy("location_id", "run").agg(
        F.count("*").alias("measured_days"), F.count_if(F.col("max_aqi") >= threshold).alias("polluted_days"),
        F.max("max_aqi").alias("peak_actual"))
    none = F.lit(0).cast("bigint")
    return episodes.join(measured, ["location_id", "run"], "left").select(
        "location_id", "start_date", "end_date", "ongoing", "peak_forecast",
        F.coalesce("measured_days", none).alias("measured_days"), F.coalesce("polluted_days", none).alias("polluted_days"),
        "peak_actual")
