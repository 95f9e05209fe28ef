"""The stored tables: ordinary Parquet tables in one warehouse folder.

A :class:`Warehouse` belongs to one deployment and starts from a read-only
dataset folder (``<source>/<name>.parquet``):

* appended tables (readings, locations, the outbox, logs) keep their first rows in the
  source and add new files in the warehouse.  New readings are partitioned by day.
* dated tables (daily aggregates, forecasts) are copied into the warehouse, partitioned by
  month, when a job first writes to them.  From then on jobs overwrite the months they change.

Rows to write are staged first, so that a job that fails before or while computing them
leaves the tables as they are, and running it again completes the work.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqilake import schemas
from aqilake.functions import ts_literal, utc_date
from aqilake.session import apply_job_settings, new_run_folder

# Tables whose jobs replace the rows of whole dates, with their date column.
DATED_TABLES = {"daily_aggregates": "date", "forecasts": "target_date", "daily_window": "date"}


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet dataset with an explicit schema; None when it is absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table of a dataset folder; an absent table reads as empty."""
    schema = schemas.TABLES[name]
    df = read_parquet(spark, f"{root}/{name}.parquet", schema)
    return df if df is not None else empty_frame(spark, schema)


def stream_reader(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder, or over one Parquet file.

    A single file, in any file system, is streamed through its folder with a
    file-name filter, since a file stream source lists a directory.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        path = place.getParent().toString()
    return reader.parquet(path)


class Warehouse:
    """The tables of one deployment, with one writer at a time."""

    def __init__(self, spark: SparkSession, source: str | None, folder: str):
        self.spark = spark
        self.source = source.rstrip("/") if source else None
        self.folder = folder.rstrip("/")
        apply_job_settings(spark)

    @classmethod
    def for_run(cls, spark: SparkSession, source: str) -> "Warehouse":
        """A fresh warehouse over ``source`` on the shared scratch base."""
        return cls(spark, source, new_run_folder(spark, "warehouse"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _source(self, name: str) -> DataFrame | None:
        return read_parquet(self.spark, f"{self.source}/{name}.parquet", schemas.TABLES[name]) if self.source else None

    def written(self, name: str, since: dt.date | None = None) -> DataFrame | None:
        """The rows that jobs have written to ``name``; None before the first write."""
        part = _partition(name)
        fields = [*schemas.TABLES[name].fields, *([T.StructField("part", T.DateType())] if part else [])]
        rows = read_parquet(self.spark, self._path(name), T.StructType(fields))
        if rows is None or part is None:
            return rows
        return (rows if since is None else rows.filter(F.col("part") >= F.lit(since.replace(day=1) if part == "month" else since))).drop("part")

    def exists(self, name: str) -> bool:
        return self._source(name) is not None or self.written(name) is not None

    def read(self, name: str, since: dt.date | None = None) -> DataFrame:
        """The table as stored now, or of a partitioned table only the days from ``since`` on."""
        own = self.written(name, since)
        parts = [own] if name in DATED_TABLES and own is not None else [self._source(name), own]
        found = [p for p in parts if p is not None] or [empty_frame(self.spark, schemas.TABLES[name])]
        if since is not None and name in DATED_TABLES:
            found = [p.filter(F.col(DATED_TABLES[name]) >= F.lit(since)) for p in found]
        elif since is not None:
            start = dt.datetime.combine(since, dt.time(), dt.timezone.utc)
            found = [p.filter(F.col("timestamp_utc") >= ts_literal(start)) for p in found]
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def scratch(self, label: str) -> str:
        """A fresh folder inside the warehouse."""
        return f"{self.folder}/_staged/{label}-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, label: str = "stage") -> DataFrame:
        """Write ``df`` to a fresh folder and read it back, so that later steps don't compute it again."""
        path = self.scratch(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table."""
        self._write(name, _typed(df, name), "append")

    def replace_dates(self, name: str, df: DataFrame) -> DataFrame:
        """Put ``df`` (staged, or cheap to compute) in place of all rows of the dates that it has, and return the table."""
        date = DATED_TABLES[name]
        rows = _typed(df, name)
        dates = rows.select(date).distinct()
        stored = self.written(name)
        if stored is None:
            self._write(name, self.read(name).join(dates, date, "left_anti").unionByName(rows), "overwrite")
        else:
            month = F.trunc(date, "month")
            months = dates.select(month.alias("_month")).distinct()
            around = stored.withColumn("_month", month).join(months, "_month", "left_semi").select(*rows.columns)
            merged = around.join(dates, date, "left_anti").unionByName(rows)
            self._write(name, self.stage(merged, name), "overwrite")
        return self.read(name)

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        """Write rows; with ``overwrite`` they replace the partitions that they fall into."""
        unit = _partition(name)
        if unit is None:
            rows.write.mode(mode).parquet(self._path(name))
            return
        day = F.col(DATED_TABLES[name]) if name in DATED_TABLES else utc_date("timestamp_utc")
        # Rows of a partition go to one writer, or to several where it is large.
        placed = rows.withColumn("part", F.trunc(day, "month") if unit == "month" else day).hint("rebalance", "part")
        placed.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self._path(name))


def _partition(name: str) -> str | None:
    """What one partition of a table holds."""
    return "month" if name in DATED_TABLES else "day" if name == "observations" else None


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields])
