"""Continuous ingest of landed current-feed payloads into observations.

The payload folder is read as a file stream with an explicit schema.  Each
micro-batch applies the batch insert rule inside ``foreachBatch``.  The id of a reading
follows from its payload and its position there, which makes the rule safe in a stream:

* a payload that landed twice, or a micro-batch that is repeated after a failure,
  gives readings that are stored already and adds nothing;
* of readings with one key the smallest id counts, so the first payload wins even
  if its file arrives after that of a later one.

No watermark is used: duplicates must be dropped however late they come,
and the observation table itself tells what has been seen.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqilake import schemas
from aqilake.operators import ingest
from aqilake.plans.jobs import insert_current
from aqilake.sources import Warehouse, current_records, empty_frame
from aqilake.sources.tables import stream_reader


@dataclass
class StreamIngestResult:
    inserted: DataFrame
    counts: DataFrame


def ingest_batch(store: Warehouse, payloads: DataFrame, batch: str) -> None:
    """Process one micro-batch of landed payloads; repeating it changes nothing."""
    normalized = store.stage(ingest.normalize_current(current_records(payloads, dedupe=False)), "normalized")
    inserted = insert_current(store, normalized)
    counts = ingest.ingest_report(normalized, inserted, store.read("locations")).withColumn("batch", F.lit(batch))
    store.append("ingest_counts", store.stage(counts, "counts"))


def run_ingest_stream(store: Warehouse, payload_path: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamIngestResult:
    """Drain the payload stream into observations and return what it inserted.

    Runs with an ``availableNow`` trigger: everything landed so far is
    processed in micro-batches, then the query stops; calling it again with
    the same checkpoint resumes after the last committed batch.
    """
    checkpoint = checkpoint or f"{store.folder}/_checkpoints/ingest"
    tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    stream = stream_reader(store.spark, payload_path, schemas.CURRENT_PAYLOADS, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda rows, number: ingest_batch(store, rows, f"{tag}-{number}"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return stream_output(store)


def stream_output(store: Warehouse) -> StreamIngestResult:
    """The current-feed readings added to the store, and counts per micro-batch and location.

    Readings that an earlier payload has replaced are left out.  A micro-batch that ran twice counts once.
    """
    added = store.written("observations")
    added = empty_frame(store.spark, schemas.OBSERVATIONS) if added is None else added
    current = added.filter(F.col("id").between(ingest.FIRST_ID["current"], ingest.FIRST_ID["historical"] - 1))
    payload, position = ingest.body_position()
    inserted = ingest.dedupe_observations(current).select(
        payload.alias("payload_id"), position.alias("record_index"), "location_id", "timestamp_utc", "aqi", "category",
        "pollutant", "raw_json")
    counts = store.read("ingest_counts").groupBy("batch", "location_id").agg(
        F.max("fetched").alias("fetched"), F.max("inserted").alias("inserted"), F.min("duplicates").alias("duplicates"),
        F.max("rejected").alias("rejected"))
    return StreamIngestResult(inserted, counts)
