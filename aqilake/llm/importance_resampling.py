"""Draw the documents that look most like a target set, by importance resampling on hashed n-grams.

Every run of one or two words is a feature and falls into a bucket by its CRC. A
bucket gains as much as the target uses it more than the corpus does. A document
weighs as much as its features gain on average. Gumbel noise on the weights makes the
highest scores a random draw without replacement, in proportion to those weights.

Arrow kernels do the work on the words of a batch at a time: lower-casing, splitting and
dictionary encoding. Neighbouring dictionary indices then stand for the pairs of words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from aqilake.llm.textbytes import pieces
from aqilake.session import scratch_base

BUCKETS = 10000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all ASCII but digits and small letters
GAIN_SCALE = 1000
PIECE_BYTES = 1 << 21


def _crc_shifts() -> np.ndarray:
    """For each k a table by byte position and value: what 2^k zero bytes behind a text do to its CRC."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> 1) ^ np.where(value & 1, np.uint32(0xEDB88320), np.uint32(0))

    def table(step) -> np.ndarray:
        return np.stack([step(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)])

    tables = [table(lambda crc: (crc >> 8) ^ value[crc & 255])]
    for _ in range(31):
        tables.append(table(lambda crc, half=tables[-1]: _shift(half, _shift(half, crc))))
    return np.stack(tables)


def _shift(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


CRC_SHIFTS = _crc_shifts()


def joined_crc(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts end to end, from their own CRCs and the length of the second."""
    out = first.copy()
    for k in range(int(second_bytes.max(initial=0)).bit_length()):
        longer = np.flatnonzero((second_bytes >> k) & 1)
        out[longer] = _shift(CRC_SHIFTS[k], out[longer])
    return out ^ second


def text_features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, the row it belongs to, and the number of words by row. Null has none."""
    own = texts.cast(pa.large_string()).take(pa.array(np.arange(len(texts))))  # ascii_lower misreads slices that share a buffer
    lists = pc.split_pattern_regex(pc.ascii_lower(own), SEPARATORS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)  # none before a first or behind a last separator
    words, rows = words.filter(filled), rows.filter(filled).to_numpy(zero_copy_only=False)
    count = np.bincount(rows, minlength=len(texts))
    encoded = words.dictionary_encode()
    index = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    known = encoded.dictionary.cast(pa.large_binary())
    crc = np.fromiter(map(zlib.crc32, known.to_pylist()), np.uint32, len(known))
    length = pc.binary_length(known).to_numpy(zero_copy_only=False).astype(np.int64)
    after_space = joined_crc(np.full(len(known), zlib.crc32(b" "), np.uint32), crc, length)
    together = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = pa.array(index[together] * len(known) + index[together + 1]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(zero_copy_only=False), max(len(known), 1))
    pair_crc = joined_crc(crc[first], after_space[second], length[second] + 1)
    found = np.concatenate([(crc % buckets)[index], (pair_crc % buckets)[pairs.indices.to_numpy(zero_copy_only=False)]])
    return found.astype(np.int64), np.concatenate([rows, rows[together]]), count


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches, text, PIECE_BYTES):
            total += np.bincount(text_features(batch.column(0), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row per bucket at most
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's to the corpus's smoothed share of each bucket, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(GAIN_SCALE * np.log(ratio)).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of each document row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            found, rows, words = text_features(batch.column(text), len(gains))
            features = np.bincount(rows, minlength=batch.num_rows)
            order = np.argsort(rows, kind="stable")
            sums = np.diff(np.concatenate([[0], np.cumsum(gains[found[order]])])[np.concatenate([[0], np.cumsum(features)])])
            columns = [batch.column(key), *(pa.array(x.astype(np.int64)) for x in (words, features, sums // np.maximum(features, 1)))]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_words", "n_features", "weight"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(weigh, f"`{key}` {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Rank the ``percent`` of documents drawn towards the texts of ``target``.

    Returns ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1, null if not drawn)
    of each document row. Only documents of at least ``least_words`` words take part in the
    draw. The noise depends on ``seed`` and the key alone; equal scores go to the smaller key. Null texts
    count as empty and weigh 0. Repeated rows each take part. An empty target weighs all alike but for the corpus's own counts.

    No task sorts all documents: scores are whole numbers within a fixed range, so ranks are
    places within a score plus the number of documents above it.
    """
    scratch_base(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-GAIN_SCALE * F.log(-F.log((noise + 0.5) / 2.0**32)))
    scored = weigh_documents(documents, gains, key, text).withColumn("score", F.col("weight") + gumbel).checkpoint()
    eligible = F.col("n_words") >= least_words
    by_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("_here"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = by_score.select(
        "score", (F.sum("_here").over(Window.orderBy(F.desc("score"))) - F.col("_here")).alias("_above"),
        F.floor(F.sum("_here").over(everything) * percent / 100).alias("_drawn"),
    )
    place = F.row_number().over(Window.partitionBy("score", eligible).orderBy(key)) + F.col("_above")
    ranked = scored.join(above, "score", "left").withColumn("rank", F.when(eligible, place).cast("bigint"))
    drawn = F.when(F.col("rank") <= F.col("_drawn"), F.col("rank"))
    return ranked.select(key, "n_words", "n_features", "weight", "score", drawn.alias("rank"))


def draw_documents(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; a repeated key brings all its rows once one of them is drawn."""
    drawn = resample(documents, target, key=key, **options).where("rank is not null").select(key).distinct()
    return documents.join(drawn, key, "left_semi").select(documents.columns)
