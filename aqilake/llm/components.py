"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aqilake.session import scratch_base

LINK_SCHEMA = "a bigint, b bigint"


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so when the driver's JVM clears away their plans, which by itself may not happen before the job ends.
    """
    spark.sparkContext._jvm.System.gc()


def link_batch(a: np.ndarray | list, b: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one from each node to the smallest node it reaches there (union-find).

    Functions that find links apply it to their output, in the same Python process.
    """
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int, parent: dict[int, int] = parent) -> int:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        nodes = [x for x in parent if root(x) != x]
        yield link_batch(nodes, [root(x) for x in nodes])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node but the smallest ones.

    ``links`` has two bigint columns; direction, repeats and self-links don't
    matter, links with a null are ignored. No links give no rows. Every node's
    neighbours are linked to its smallest neighbour, on the larger and the smaller side in turn,
    until nothing changes; the number of passes grows with the logarithm of the
    graph's diameter. Each pass is written to the shared checkpoint folder.
    """
    scratch_base(links.sparkSession)
    a, b = links.columns[:2]
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while seen != (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def by_group(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """The rows sorted by bigint ``key`` within partitions, each group in one of them.

    Groups of over ``block`` rows are cut into blocks by a hash of ``member``.
    Every pair of blocks becomes a group of its own, so that any two rows of the
    group still meet, in tasks of bounded size.
    """
    dealt = rows.repartition(key)
    large = dealt.groupBy(key).agg(F.count("*").alias("_size")).where(F.col("_size") > block)
    rest = [c for c in rows.columns if c != key]
    split = dealt.join(large, key).select(F.explode(_block_pairs(key, member, block)).alias(key), *rest).repartition(key)
    return dealt.join(large, key, "left_anti").select(key, *rest).unionByName(split).sortWithinPartitions(key)


COUNTERS = 1 << 16


def deal_groups(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """The rows as in ``by_group``, but shuffled once, at the price of working them out once more for a rough count.

    The count is kept for a fixed number of key ranges. A group of over ``block`` rows lifts
    its range that far above the average, and all groups of such a range are split.
    """
    counter = F.pmod(F.xxhash64(key), F.lit(COUNTERS))
    counts = rows.groupBy(counter.alias("counter")).count().collect()  # no more than COUNTERS rows
    usual = sum(n for _, n in counts) // COUNTERS
    large = [(k, n) for k, n in counts if n > usual + block]
    if large:
        sizes = F.broadcast(rows.sparkSession.createDataFrame(large, "_counter bigint, _size bigint"))
        keys = F.when(F.col("_size").isNull(), F.array(key)).otherwise(_block_pairs(key, member, block))
        rest = [c for c in rows.columns if c != key]
        rows = rows.join(sizes, counter == F.col("_counter"), "left").select(F.explode(keys).alias(key), *rest)
    return rows.repartition(key).sortWithinPartitions(key)


def split_large_groups(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """The rows of a stored table with new keys where a group has over ``block`` rows.

    Such groups are split as in ``by_group``. Use it where rows are still to gain
    their text, so that this isn't worked out more than once.
    """
    large = rows.groupBy(key).agg(F.count("*").alias("_size")).where(F.col("_size") > block)
    keys = F.when(F.col("_size").isNull(), F.array(key)).otherwise(_block_pairs(key, member, block))
    return rows.join(large, key, "left").select(F.explode(keys).alias(key), *(c for c in rows.columns if c != key))


def _block_pairs(key: str, member: str, block: int) -> Column:
    """Keys for all pairs of blocks that the row's own block is in."""
    blocks = F.ceil(F.col("_size") / (block // 2))
    own = F.pmod(F.xxhash64(member), blocks)
    each = F.sequence(F.lit(0).cast("bigint"), blocks - 1)
    return F.transform(each, lambda other: F.xxhash64(key, F.least(own, other), F.greatest(own, other)))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by their first column so that no group is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        if cut:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
