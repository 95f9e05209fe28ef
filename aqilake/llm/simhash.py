"""SimHash near-duplicates with pigeonring filtering.

A 64-bit fingerprint is cut into one segment more than the bits that may differ.
If two fingerprints are within that distance, then going round the ring from
some segment, the first has no difference, the first two have one at most, the
first three two at most, and so on. Fingerprints are therefore dealt by pairs of
neighbouring segments: equal in the first, and equal but for one bit in the
second. Only what meets there is compared in full. Keys of about 26 bits keep
those groups small for billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aqilake.llm.components import LINK_SCHEMA, by_group, connected_components, link_batch, merge_links, whole_groups
from aqilake.session import scratch_base

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Fingerprints that one task compares with each other; larger groups are dealt out as pairs of blocks.
BLOCK = 20_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shingle_hashes(words: Column, size: int) -> Column:
    """XXH64 (seed 42) of each run of ``size`` words joined by spaces; of all words if there are fewer."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda at: F.xxhash64(F.concat_ws(" ", *(F.get(words, at + k) for k in range(size)))),
    )
    few = F.when(F.size(words) > 0, F.array(F.xxhash64(F.concat_ws(" ", words)))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) >= size, runs).otherwise(few)


def _majority(key: str):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            starts = hashes.offsets.to_numpy().astype(np.int64)
            values = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
            out = np.zeros(batch.num_rows, np.uint64)
            for row in range(batch.num_rows):
                own = values[starts[row] : starts[row + 1]]
                if len(own):
                    ones = np.zeros(64, np.int64)
                    for at in range(0, len(own), 1 << 16):
                        bits = np.unpackbits(own[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                        ones += bits.sum(axis=0, dtype=np.int64)
                    out[row] = np.packbits(2 * ones > len(own), bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(out.view(np.int64))], names=[key, "fingerprint"])

    return fingerprints


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` of each document row.

    A bit is set if it is set in over half of the hashes of the document's word
    shingles, repeats included. Null texts and texts without words have
    fingerprint zero.
    """
    kind = documents.schema[key].dataType.simpleString()
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())
    words = documents.select(key, F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), "").alias("words"))
    hashes = words.select(key, shingle_hashes(F.col("words"), shingle_words).alias("hashes"))
    return hashes.mapInArrow(_majority(key), f"`{key}` {kind}, fingerprint bigint")


def ring_keys(values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The group keys of each fingerprint, and the fingerprint's row for each key.

    A key joins the number and value of a segment with the value of the next one.
    Where the next one may differ in one bit, the fingerprint that has the bit
    set also takes the key without it.
    """
    count = most_bits + 1
    edges = [64 * k // count for k in range(count + 1)]
    keys, rows = [], []
    everyone = np.arange(len(values))
    for k in range(count):
        n = (k + 1) % count
        first = values >> np.uint64(edges[k]) & np.uint64((1 << edges[k + 1] - edges[k]) - 1)
        width = edges[n + 1] - edges[n]
        second = values >> np.uint64(edges[n]) & np.uint64((1 << width) - 1)
        prefix = (first * np.uint64(count) + np.uint64(k)) << np.uint64(width)
        keys.append(prefix | second)
        rows.append(everyone)
        for bit in range(width):
            has = np.flatnonzero(second >> np.uint64(bit) & np.uint64(1))
            keys.append(prefix[has] | second[has] ^ np.uint64(1 << bit))
            rows.append(has)
    return np.concatenate(keys), np.concatenate(rows)


def _deal(most_bits: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 1 << 14):
                own = values[at : at + (1 << 14)]
                keys, rows = ring_keys(own.view(np.uint64), most_bits)
                yield link_batch(keys.view(np.int64), own[rows])

    return deal


def _close(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= most_bits


def spanning_links(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect everything within ``most_bits`` of each other, fewer than there are values."""
    links, left = [], values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _close(left, one, most_bits)
            links += [(int(one), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _compare(most_bits: int):
    """Links among fingerprints with the same key; rows come sorted by key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            two = starts[sizes == 2]
            two = two[_close(values[two], values[two + 1], most_bits)]
            found = [(values[two].view(np.int64), values[two + 1].view(np.int64))]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                if own := spanning_links(np.unique(values[start : start + size]), most_bits):
                    found.append(tuple(np.array(own, np.uint64).view(np.int64).T))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield link_batch(a[a != b], b[a != b])

    return lambda batches: merge_links(compare(batches))


def link_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links that connect all distinct fingerprints which are ``most_bits`` or fewer apart, directly or in steps.

    Groups of over ``block`` fingerprints are split into blocks, and every pair
    of blocks is compared by a task of its own.
    """
    dealt = distinct.mapInArrow(_deal(most_bits), LINK_SCHEMA)
    return by_group(dealt, "a", "b", block).mapInArrow(_compare(most_bits), LINK_SCHEMA)


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """One row per document row: ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest key among the documents that can be reached
    over fingerprints at most ``most_bits`` apart, the document itself included.
    Null and empty texts share fingerprint zero and are linked like any other.
    Repeated rows each get a row; a null key joins its component but never names
    it, unless all keys there are null. An empty table gives no rows.
    """
    scratch_base(documents.sparkSession)
    marked = fingerprints(documents, key, text, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), most_bits))
    classes = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    named = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    of = classes.join(named, "root").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Exactly one row of each group of near-duplicates, with its columns as they are.

    The row with the smallest key stays, a null key being the smallest. Of rows with the same key
    and text any one stays; rows with the same key and other texts are judged apart.
    """
    content = F.xxhash64(key, text)
    named = documents.select(F.struct(F.col(key).alias("key"), content.alias("content")).alias("id"), F.col(text).alias("text"))
    found = near_duplicates(named, "id", "text", **options)
    kept = found.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("id.content").agg(F.count("*").alias("rows")).checkpoint()
    rows = documents.select(F.struct("*").alias("row"), content.alias("content"))
    once = rows.join(kept.where("rows = 1"), "content", "left_semi")
    again = kept.where("rows > 1")
    if not again.isEmpty():
        once = once.unionByName(rows.join(again, "content", "left_semi").dropDuplicates(["content"]))
    return once.select("row.*")
