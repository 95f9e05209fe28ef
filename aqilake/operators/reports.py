"""Dashboard and read-API results: named history, cards, accuracy and summaries.

Global values (the newest date of a history window) are scalar subqueries,
evaluated once and applied as a filter, never a global window or a join
against a one-row frame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqilake.functions import aqi_label, ts_literal, utc_date
from aqilake.operators.alerts import THRESHOLD, latest_model_forecasts
from aqilake.operators.daily import real_days
from aqilake.operators.models import FOREST_MODEL_NAME

DAILY_COLUMNS = ["max_aqi", "mean_aqi", "min_aqi", "is_interpolated"]


def _names(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("id").alias("location_id"), "name")


def with_location_name(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join that attaches the stored name; unknown locations drop out."""
    return df.join(_names(locations), "location_id")


def history_window(daily: DataFrame, locations: DataFrame, days_back: int = 60,
                   name: str | None = None) -> DataFrame:
    """Named daily rows from (newest named date - ``days_back``) on.

    The newest date is taken over all named rows before the name filter.
    """
    named = with_location_name(daily, locations)
    cutoff = named.select(F.date_sub(F.max("date"), days_back)).scalar()
    rows = named.filter(F.col("date") >= cutoff)
    if name is not None:
        rows = rows.filter(F.col("name") == F.lit(name))
    return rows.select("location_id", "name", "date", *DAILY_COLUMNS)


def trend_series(history: DataFrame) -> DataFrame:
    """Daily maximum per named location, labelled as a real or estimated point."""
    series = F.when(F.col("is_interpolated") == F.lit(True), F.lit("estimated")).otherwise(F.lit("real"))
    return history.select("location_id", "name", "date", series.alias("series"), "max_aqi")


def daily_listing(history: DataFrame) -> DataFrame:
    """History rows by name ascending, then date descending (a distributed sort)."""
    return history.select("name", "location_id", "date", *DAILY_COLUMNS).orderBy(
        F.col("name").asc(), F.col("date").desc()
    )


def latest_forecasts(forecasts: DataFrame, locations: DataFrame) -> DataFrame:
    """Every forecast at each location's latest target date; ties of models all kept.

    The latest date per location is a partial aggregation, joined back with
    a semi-join, so repeated rows of one location are combined map-side and
    a hot (location, date) key can be split by adaptive skew handling
    instead of being sorted whole in one window task.
    """
    latest = forecasts.groupBy("location_id").agg(F.max("target_date").alias("target_date"))
    top = forecasts.join(latest, ["location_id", "target_date"], "left_semi")
    named = top.join(locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name")),
                     "location_id")
    return named.select("location_id", "location_name", "target_date", "forecast_aqi", "model_name")


def forecast_cards(forecasts: DataFrame, locations: DataFrame, name: str | None = None,
                   threshold: int = THRESHOLD) -> DataFrame:
    """Exactly one newest forecast per location name, with its label and alert flag.

    Ties on the newest date go to the greatest model name (null lowest),
    then location id, then value.
    """
    named = with_location_name(forecasts, locations)
    if name is not None:
        named = named.filter(F.col("name") == F.lit(name))
    pick = F.max(F.struct("target_date", "model_name", "location_id", "forecast_aqi")).alias("c")
    cards = named.groupBy("name").agg(pick).select("name", "c.*")
    return cards.select(
        "name", "location_id", "target_date", "forecast_aqi", "model_name",
        aqi_label("forecast_aqi").alias("label"),
        (F.col("forecast_aqi") >= F.lit(threshold)).alias("is_alert"),
    )


def forecast_vs_actual(forecasts: DataFrame, daily: DataFrame, locations: DataFrame,
                       days_back: int = 60, name: str | None = None,
                       real_only: bool = False) -> DataFrame:
    """Each forecast with the daily maximum of its target date, from the cutoff on."""
    named_daily = with_location_name(daily, locations)
    cutoff = named_daily.select(F.date_sub(F.max("date"), days_back)).scalar()
    actual_rows = real_days(daily).withColumn("is_interpolated", F.lit(False)) if real_only else daily
    actuals = actual_rows.select(
        "location_id", F.col("date").alias("target_date"), F.col("max_aqi").alias("actual_aqi")
    )
    pairs = with_location_name(forecasts, locations).join(actuals, ["location_id", "target_date"])
    pairs = pairs.filter(F.col("target_date") >= cutoff)
    if name is not None:
        pairs = pairs.filter(F.col("name") == F.lit(name))
    return pairs.select("location_id", "name", "target_date", "model_name", "forecast_aqi", "actual_aqi")


def forecast_mae(pairs: DataFrame) -> DataFrame:
    """One mean absolute error over all pairs, all locations and models pooled."""
    both = F.col("forecast_aqi").isNotNull() & F.col("actual_aqi").isNotNull()
    err = F.abs(F.col("forecast_aqi") - F.col("actual_aqi")).cast("double")
    return pairs.agg(F.count_if(both).cast("long").alias("n_pairs"), F.avg(F.when(both, err)).alias("mae"))


def forecast_accuracy_by_model(pairs: DataFrame) -> DataFrame:
    """Per model: pairs with an actual, mean absolute error and mean signed error."""
    ok = F.col("actual_aqi").isNotNull() & F.col("forecast_aqi").isNotNull()
    diff = (F.col("forecast_aqi") - F.col("actual_aqi")).cast("double")
    return pairs.groupBy("model_name").agg(
        F.count_if(F.col("actual_aqi").isNotNull()).cast("long").alias("n_pairs"),
        F.avg(F.when(ok, F.abs(diff))).alias("mae"),
        F.avg(F.when(ok, diff)).alias("bias"),
    )


def high_forecasts(forecasts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Stored forecasts at or above the threshold (the threshold itself counts)."""
    return forecasts.filter(F.col("forecast_aqi") >= F.lit(threshold))


def forecast_labels(forecasts: DataFrame) -> DataFrame:
    """Every stored forecast with its five-band display label."""
    return forecasts.select("location_id", "target_date", "model_name", "forecast_aqi",
                            aqi_label("forecast_aqi").alias("label"))


def threshold_summary(forecasts: DataFrame, threshold: int = THRESHOLD,
                      model_name: str = FOREST_MODEL_NAME) -> DataFrame:
    """How many locations' latest forecasts of a model reach the threshold, and the largest."""
    current = latest_model_forecasts(forecasts, model_name)
    return current.agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_if(F.col("forecast_aqi") >= F.lit(threshold)).cast("long").alias("n_over"),
        F.max("forecast_aqi").alias("max_forecast_aqi"),
    )


def staleness(daily: DataFrame, as_of: dt.datetime | str, max_hours: int = 48) -> DataFrame:
    """Age of the newest real date in whole days times 24, and whether it is stale."""
    newest = real_days(daily).agg(F.max("date").alias("newest_date"))
    today = utc_date(ts_literal(as_of))
    age = (F.datediff(today, F.col("newest_date")) * 24).cast("int")
    return newest.select(
        "newest_date",
        age.alias("age_hours"),
        F.coalesce(age > F.lit(max_hours), F.lit(False)).alias("is_stale"),
    )


def monthly_air_quality(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Measured days per location, month and index band, with the mean and the worst daily maximum.

    Days are real rows with a maximum. Values outside the five lower bands,
    negative ones included, count as hazardous.
    """
    real = daily.filter(~F.coalesce("is_interpolated", F.lit(False)) & F.col("max_aqi").isNotNull())
    known = real.join(locations.select(F.col("id").alias("location_id"), "name"), "location_id")
    aqi = F.col("max_aqi")
    bands = {"good": (0, 50), "moderate": (51, 100), "sensitive": (101, 150), "unhealthy": (151, 200), "very_unhealthy": (201, 300)}
    counts = [F.count_if(aqi.between(low, high)).alias(f"{band}_days") for band, (low, high) in bands.items()]
    return known.groupBy("location_id", F.trunc("date", "month").alias("month"), "name").agg(
        F.count("*").alias("measured_days"),
        *counts,
        F.count_if(~aqi.between(0, 300)).alias("hazardous_days"),
        F.avg(aqi).alias("mean_max_aqi"),
        F.max(aqi).alias("worst_aqi"),
        F.min_by("date", F.struct(-aqi, "date")).alias("worst_date"),
    )


def alert_threshold_curve(forecasts: DataFrame, daily: DataFrame, polluted_from: int = 100) -> DataFrame:
    """Per model and possible alert level, what warning at that level would have caught, missed and falsely announced.

    Forecasts count where the day was measured.  They are first counted by model and value, so that the
    running totals go over a few hundred rows of each model.
    """
    real = real_days(daily).filter(F.col("max_aqi").isNotNull()).select("location_id", F.col("date").alias("target_date"), "max_aqi")
    polluted = F.col("max_aqi") >= polluted_from
    counts = forecasts.join(real, ["location_id", "target_date"]).groupBy("model_name", F.col("forecast_aqi").alias("threshold")).agg(
        F.count_if(polluted).alias("_bad"), F.count_if(~polluted).alias("_good"))
    model = Window.partitionBy("model_name")
    warned = model.orderBy(F.desc("threshold"))
    caught, false_alarms = F.sum("_bad").over(warned), F.sum("_good").over(warned)
    return counts.select(
        "model_name", "threshold", caught.alias("caught"), (F.sum("_bad").over(model) - caught).alias("missed"),
        false_alarms.alias("false_alarms"), (F.sum("_good").over(model) - false_alarms).alias("quiet"))
