"""Lag, rolling and target features over each location's real daily rows.

All frames count rows, not calendar days: estimates are removed first, so a
lag or a rolling window reaches across gaps.  Every window partitions by
location, so the work spreads over locations and one location's series
(bounded by the calendar) is the largest unit a task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqilake.operators.daily import real_days

LAGS = (1, 2, 3)
ROLLING = (3, 7)
# Location ids that agree but for so many low bits are summed up together.
ID_BLOCK_BITS = 10
FEATURES = ["lag1", "lag2", "lag3", "roll3", "roll7"]


def _by_date():
    return Window.partitionBy("location_id").orderBy("date")


def _lag(k: int) -> Column:
    return F.lag("max_aqi", k).over(_by_date()).cast("double").alias(f"lag{k}")


def _rolling(k: int) -> Column:
    frame = _by_date().rowsBetween(1 - k, 0)
    full = F.count("max_aqi").over(frame) == k
    return F.when(full, F.avg("max_aqi").over(frame)).alias(f"roll{k}")


def _target() -> Column:
    return F.lead("max_aqi", 1).over(_by_date()).cast("double").alias("target")


def lag_features(real: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """``lagK`` = ``max_aqi`` of the real row K rows earlier, as a double."""
    return real.select("location_id", "date", "max_aqi", *[_lag(k) for k in lags])


def rolling_features(real: DataFrame, sizes: Sequence[int] = ROLLING) -> DataFrame:
    """Trailing means including the current row; null until the window is full."""
    return real.select("location_id", "date", *[_rolling(k) for k in sizes])


def next_day_target(real: DataFrame) -> DataFrame:
    """``target`` = the next real row's ``max_aqi``, however many days later."""
    return real.select("location_id", "date", _target())


def feature_frame(real: DataFrame, with_target: bool = True) -> DataFrame:
    """All features (and the target) in one select, planned as one Window node."""
    cols = [_lag(k) for k in LAGS] + [_rolling(k) for k in ROLLING]
    if with_target:
        cols.append(_target())
    return real.select("location_id", "date", "max_aqi", *cols)


def training_features(daily: DataFrame) -> DataFrame:
    """The training frame: real rows with every feature and the target present."""
    frame = feature_frame(real_days(daily))
    return frame.dropna(subset=FEATURES + ["target"])


def replay_features(daily: DataFrame) -> DataFrame:
    """The training frame with what a forecaster knew of each target's month.

    ``target_date`` is the date of the target's row, ``month`` its first day, and
    ``mean_before`` the mean maximum of the location's real days before that month,
    null if it had none.
    """
    real = real_days(daily)
    target_date = F.lead("date", 1).over(_by_date()).alias("target_date")
    rows = feature_frame(real).withColumn("target_date", target_date).dropna(subset=FEATURES + ["target"])
    months = real.filter(F.col("max_aqi").isNotNull()).groupBy("location_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("max_aqi").alias("_sum"), F.count(F.lit(1)).alias("_days"))
    before = Window.partitionBy("location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    means = months.select("location_id", "month", (F.sum("_sum").over(before) / F.sum("_days").over(before)).alias("mean_before"))
    # The target's own row has a maximum, so its month is among these.
    return rows.withColumn("month", F.trunc("target_date", "month")).join(means, ["location_id", "month"])


def horizon_features(daily: DataFrame, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Complete real rows with the maximum measured ``horizon`` calendar days later as the target."""
    real = real_days(daily)
    frame = feature_frame(real, with_target=False).dropna(subset=FEATURES)
    ahead = frame.withColumn("horizon", F.explode(F.array(*map(F.lit, horizons)))).withColumn(
        "target_date", F.date_add("date", F.col("horizon")))
    later = real.select("location_id", F.col("date").alias("target_date"), F.col("max_aqi").cast("double").alias("target"))
    return ahead.join(later.dropna(), ["location_id", "target_date"])


def split_by_date(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Flag rows ``in_train`` up to the given share of the target dates, and ``in_test`` after that."""
    dates = sorted(r[0] for r in rows.select("target_date").distinct().collect())  # no more than the calendar has
    last = dates[max(int(fraction * len(dates)), 1) - 1] if dates else None
    in_train = F.col("target_date") <= F.lit(last)
    return rows.select("*", in_train.alias("in_train"), (~in_train).alias("in_test"))


def recent_real_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` real rows of each location, however old (a per-group top-k)."""
    w = Window.partitionBy("location_id").orderBy(F.col("date").desc())
    real = real_days(daily)
    return real.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def _latest_non_null(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c)


def serving_features(daily: DataFrame, n: int = 10) -> DataFrame:
    """One row per location for the next-day forecast, from its last ``n`` real rows.

    Features are computed within those rows only; each column then takes
    its latest non-null value, so incomplete rows still give a row.
    """
    recent = recent_real_days(daily, n)
    frame = feature_frame(recent, with_target=False).withColumn(
        "max_aqi", F.col("max_aqi").cast("double")
    )
    return frame.groupBy("location_id").agg(
        F.max("date").alias("date"),
        *[_latest_non_null(c) for c in ["max_aqi"] + FEATURES],
    )


def train_test_split(
    features: DataFrame, fraction: float = 0.8, min_rows: int = 20, mode: str = "positional"
) -> DataFrame:
    """Flag each training row ``in_train`` / ``in_test``.

    ``positional``: rows sorted by (location, date); the first
    ``floor(fraction * n)`` train and the rest test, so the last locations
    are held out.  Under ``min_rows`` rows every row is in both sets.
    ``chronological``: one date cutoff for all locations at the same
    fraction of distinct dates.

    The global position is a running sum of row counts, first within blocks of
    neighbouring location ids and then over the blocks, added to a row number per
    location.  No task sees the rows, or even the counts, of all locations.
    """
    if mode not in ("positional", "chronological"):
        raise ValueError(f"unknown split mode {mode!r}")
    counts = features.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_block", F.shiftright("location_id", ID_BLOCK_BITS))
    before = Window.partitionBy("_block").orderBy("location_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_rows")).select(
        "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    offsets = counts.select("location_id", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_within")).join(
        blocks, "_block").select("location_id", (F.col("_start") + F.col("_within")).alias("_offset"), "_total")
    if mode == "positional":
        rn = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
        ranked = features.withColumn("_rn", rn).join(offsets, "location_id")
        position = F.col("_offset") + F.col("_rn")
        cut = F.floor(F.col("_total") * F.lit(fraction))
        small = F.col("_total") < min_rows
        return ranked.select(
            "*",
            (small | (position <= cut)).alias("in_train"),
            (small | (position > cut)).alias("in_test"),
        ).drop("_rn", "_offset", "_total")
    dates = features.select("date").distinct()
    order = Window.orderBy("date")
    ranked_dates = dates.select("date", F.row_number().over(order).alias("_d"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_nd"))
    total = offsets.select(F.max("_total")).scalar()
    joined = features.join(ranked_dates, "date")
    cut = F.floor(F.col("_nd") * F.lit(fraction))
    small = total < min_rows
    return joined.select(
        "*",
        (small | (F.col("_d") <= cut)).alias("in_train"),
        (small | (F.col("_d") > cut)).alias("in_test"),
    ).drop("_d", "_nd")
