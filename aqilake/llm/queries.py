"""The text operators applied to whole tables: each function takes (spark, dataset folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aqilake.llm import (
    decontamination, importance_resampling, language_id, line_dedup, line_frequency, packing, pii, quality, simhash,
    substring_dedup, toxicity, warc,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable part number of a row, for holding out test rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    documents = _table(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    found = language_id.identify_language(documents, learn_from=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens dealt to training sequences of 2048."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its class of near-duplicates."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    held_out = _fold("doc_id", 5) == 0
    scores = quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), learn_from=~held_out)
    good = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", good.alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats phrases of the benchmark."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return decontamination.contamination_digest(found)


def line_frequency_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document by the rules on repetition and shared lines."""
    return line_frequency.line_frequency_rules(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it is read back from deduplicated archives."""
    archives = warc.archive_pages(_table(spark, root, "pages")).checkpoint()  # written once
    found = warc.resolve_revisits(warc.read_archives(archives))
    return found.withColumns({"page_id": F.col("page").cast("bigint"), "refers_to": F.col("refers_to").cast("bigint")}).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data found in every document."""
    return pii.personal_data_digest(pii.find_personal_data(_table(spark, root, "documents")))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of the corpus, exactly or nearly."""
    return line_dedup.line_report(_table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without byte strings that occur elsewhere too."""
    found = substring_dedup.remove_repeated_strings(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The weight of every document by its likeness to the benchmark, and the rank of the quarter drawn by it."""
    drawn = importance_resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    held_out = _fold("doc_id", 5) == 0
    scores = toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), learn_from=~held_out)
    toxic = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", toxic.alias("predicted"))
