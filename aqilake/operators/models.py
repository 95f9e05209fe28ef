"""Next-day forecasters: persistence and per-location mean baselines, and a
random forest on the lag and rolling features (MLlib, trained on executors).
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqilake.functions import round_aqi
from aqilake.operators.features import FEATURES

FOREST_MODEL_NAME = "random_forest_v1"
PERSISTENCE_MODEL_NAME = "persistence"
MEAN_MODEL_NAME = "mean"
STRATEGIES = ("persistence", "mean")
# A forest of 100 trees keeps about 1.4 KB for each training row, which a task reads again at every tree level.
ROWS_PER_TASK = 100_000
# Sort order that brings similar rows together.
BY_SIMILARITY = ["roll3", "lag1", "roll7", "lag2", "lag3"]

MEANS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("mean_max_aqi", T.DoubleType()),
])


class ModelNotFoundError(FileNotFoundError):
    """A forecasting run asked for a model that was never saved."""


def persistence_forecast(real: DataFrame) -> DataFrame:
    """Each real row's own ``max_aqi`` as the prediction (a double)."""
    return real.select("location_id", "date", F.col("max_aqi").cast("double").alias("prediction"))


class BaselineModel:
    """A fitted baseline: ``persistence`` needs no state, ``mean`` holds per-location means."""

    def __init__(self, strategy: str, means: DataFrame | None):
        if strategy not in STRATEGIES:
            raise ValueError(f"unknown baseline strategy {strategy!r}")
        if strategy == "mean" and means is None:
            raise ValueError("the mean baseline has not been fitted")
        self.strategy = strategy
        self.means = means

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``: the row's ``max_aqi``, or its location's fitted mean."""
        if self.strategy == "persistence":
            return rows.withColumn("prediction", F.col("max_aqi").cast("double"))
        means = self.means.select("location_id", F.col("mean_max_aqi").alias("prediction"))
        return rows.join(means, "location_id", "left")

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        meta = json.dumps({"strategy": self.strategy})
        spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").json(f"{path}/meta")
        means = self.means if self.means is not None else spark.createDataFrame([], MEANS_SCHEMA)
        means.write.mode("overwrite").parquet(f"{path}/means")

    @classmethod
    def load(cls, path: str) -> "BaselineModel":
        spark = SparkSession.active()
        try:
            meta = json.loads(spark.read.schema("meta string").json(f"{path}/meta").first()["meta"])
        except (AnalysisException, TypeError) as err:
            raise ModelNotFoundError(f"no baseline model saved at {path}") from err
        means = spark.read.schema(MEANS_SCHEMA).parquet(f"{path}/means")
        return cls(meta["strategy"], means if meta["strategy"] == "mean" else None)


def fit_baseline(real: DataFrame, strategy: str = "persistence") -> BaselineModel:
    """Fit a baseline on real daily rows."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown baseline strategy {strategy!r}")
    if strategy == "persistence":
        return BaselineModel(strategy, None)
    means = real.filter(F.col("max_aqi").isNotNull()).groupBy("location_id").agg(
        F.avg("max_aqi").alias("mean_max_aqi")
    )
    return BaselineModel(strategy, means)


def mean_forecast(real: DataFrame, fit_end) -> DataFrame:
    """Per-location mean of rows before ``fit_end``, predicted for rows on or after it."""
    history = real.filter(F.col("date") < F.lit(fit_end))
    later = real.filter(F.col("date") >= F.lit(fit_end)).select("location_id", "date", "max_aqi")
    model = fit_baseline(history, "mean")
    return model.transform(later).select("location_id", "date", "prediction")


def forest_pipeline(num_trees: int = 100, seed: int = 42, max_depth: int = 10,
                    features: Sequence[str] = FEATURES) -> Pipeline:
    """Assembler plus a random-forest regressor on the five features; every
    feature is a candidate at each split."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # Larger node groups and cached node ids cut the passes over the data
    # per tree level; neither changes the fitted trees.
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="target", predictionCol="prediction",
        numTrees=num_trees, seed=seed, maxDepth=max_depth, featureSubsetStrategy="all",
        maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, forest])


def spread_for_training(train: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Spread the training rows over at least one partition per core, and over more where those would be too large.

    Each tree level is one distributed aggregation over the partitions, so a
    frame read from a few files would otherwise train on a few cores.  Hash
    partitioning on the row key plus a sort keeps the layout, and therefore
    the bootstrap samples, the same from run to run.  Above ``rows_per_task`` rows
    the sort is by feature first: neighbouring rows then mostly fall into the same
    tree nodes, whose sums stay in the processor's cache.
    """
    spark = train.sparkSession
    try:
        parts = max(spark.sparkContext.defaultParallelism, train.rdd.getNumPartitions())
    except Exception:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows = train.count()
    key = ["location_id", "date"]
    first = [c for c in BY_SIMILARITY if c in train.columns] if n_rows > rows_per_task else []
    order = dict.fromkeys([*first, *key, *train.columns])
    return train.repartition(max(parts, math.ceil(n_rows / rows_per_task)), *key).sortWithinPartitions(*order)


def train_forest(train: DataFrame, num_trees: int = 100, seed: int = 42, max_depth: int = 10,
                 features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit one global regressor (the location is not a feature)."""
    rows = spread_for_training(train).cache()
    try:
        return forest_pipeline(num_trees, seed, max_depth, features).fit(rows)
    finally:
        rows.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def model_exists(path: str) -> bool:
    """Whether a forest is saved at ``path``."""
    try:
        load_model(path)
    except ModelNotFoundError:
        return False
    return True


def load_model(path: str) -> PipelineModel:
    """Reload a saved forest; a missing model is an error."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        if not any(sign in str(err) for sign in ("Input path does not exist", "PATH_NOT_FOUND", "FileNotFoundException")):
            raise
        raise ModelNotFoundError(f"no forecasting model saved at {path}") from err


def baseline_mae(test: DataFrame, column: str = "lag1") -> DataFrame:
    """Test-set MAE of predicting ``target`` by ``column`` (``lag1`` or ``max_aqi``)."""
    err = F.abs(F.col("target") - F.col(column).cast("double"))
    return test.agg(
        F.lit(column).alias("column"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err).alias("mae"),
    )


def compare_models(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test-set MAE of the forest beside the ``lag1`` baseline."""
    scored = model.transform(test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("target") - F.col("lag1"))).alias("baseline"),
        F.avg(F.abs(F.col("target") - F.col("prediction"))).alias("forest"),
    )
    return stats.select(
        F.explode(F.array(
            F.struct(F.lit("baseline_lag1").alias("model"), "n_test", F.col("baseline").alias("mae")),
            F.struct(F.lit("random_forest").alias("model"), "n_test", F.col("forest").alias("mae")),
        )).alias("r")
    ).select("r.*")


def forecast_next_day(serving: DataFrame, model: PipelineModel | BaselineModel,
                      model_name: str) -> DataFrame:
    """Score serving rows and round; the target date is the last real date plus one.

    The forest cannot score missing features, so such rows are skipped for
    it; baselines score every row with a value.
    """
    if isinstance(model, BaselineModel):
        scored = model.transform(serving)
    else:
        complete = serving.dropna(subset=FEATURES)
        scored = model.transform(complete)
    out = scored.select(
        "location_id",
        F.date_add("date", 1).alias("target_date"),
        round_aqi("prediction").alias("forecast_aqi"),
        F.lit(model_name).alias("model_name"),
    )
    return out.filter(F.col("forecast_aqi").isNotNull())


REPLAY_PREDICTIONS = {"persistence": "max_aqi", "mean": "mean_before", "forest": "prediction"}


def replay_errors() -> list[Column]:
    """Mean absolute and root mean squared error of each forecaster over replayed rows."""
    miss = {name: F.col("target") - F.col(column) for name, column in REPLAY_PREDICTIONS.items()}
    return [e for name, x in miss.items() for e in (
        F.avg(F.abs(x)).alias(f"{name}_mae"), F.sqrt(F.avg(x * x)).alias(f"{name}_rmse"))]


HORIZON_FORECAST = "location_id bigint, horizon int, target_date date, forecast_aqi int"
HORIZON_SCORE = "horizon int, n_test bigint, persistence_mae double, forest_mae double"


def forecast_ahead(model: PipelineModel, serving: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Complete serving rows scored for the days that follow each location's last real date."""
    ahead = serving.withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
    return model.transform(ahead).select(
        "location_id", "horizon", F.date_add("date", F.col("horizon")).alias("target_date"), round_aqi("prediction").alias("forecast_aqi"))


def score_horizons(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per horizon the mean absolute errors of the forest and of the last day's own maximum over held-out rows."""
    return model.transform(test).groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("target") - F.col("max_aqi"))).alias("persistence_mae"),
        F.avg(F.abs(F.col("target") - F.col("prediction"))).alias("forest_mae"))
