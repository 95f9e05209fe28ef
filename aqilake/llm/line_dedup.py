"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Equal lines of any length are found by their hash. Lines of at least one shingle
also get MinHash signatures of their character shingles. Lines that agree in one band of the signature meet in a group, where their shingle sets are compared
exactly. Linked lines form components by distributed union-find, and each
component keeps its first line. Text is only moved for lines that share a band
with a different line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aqilake.llm.components import (
    LINK_SCHEMA, connected_components, free_finished_shuffles, link_batch, merge_links, split_large_groups, whole_groups,
)
from aqilake.llm.textbytes import SubstringHashes, mix, pieces, utf8
from aqilake.session import scratch_base

SIMILARITY = 0.8
#: Short enough that a changed word in a line of 90 characters leaves it similar.
SHINGLE_CHARS = 5
#: Bands and rows: a pair at a similarity of 0.8 shares a band with a probability of 0.992.
#: Unrelated lines share many short shingles; with fewer rows they would often meet.
BANDS, ROWS = 16, 6
#: Lines that one task compares with each other; larger groups are dealt out as pairs of blocks.
BLOCK = 4000
PIECE_BYTES = 1 << 19

FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class Lines:
    """The lines of a column of texts that aren't blank, in lower-case ASCII: bytes, bounds, row and number in the row."""

    def __init__(self, column: pa.Array, least_chars: int) -> None:
        raw, starts = utf8(column)
        rows, row_ends = len(column), starts[1:] + np.arange(len(column))
        inside = np.ones(len(raw) + rows, bool)
        inside[row_ends] = False
        self.data = np.full(len(inside), 10, np.uint8)  # a line end after each text
        self.data[inside] = raw | ((raw - np.uint8(65) < 26).view(np.uint8) << 5)
        end = np.flatnonzero(self.data == 10)
        begin = np.concatenate([[0], end[:-1] + 1]) if rows else end
        row = np.searchsorted(row_ends, end)
        self.counts = np.bincount(row, minlength=rows)
        number = np.arange(len(end)) - np.searchsorted(row, row)
        #: Where characters begin, and how many begin before each byte.
        first_byte = (self.data & 0xC0) != 0x80
        self.chars = np.flatnonzero(first_byte)
        before = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(first_byte, out=before[1:])
        visible = (self.data != 32) & (self.data - np.uint8(9) >= 5)
        use = before[end] - before[begin] >= least_chars
        if len(use):
            use &= np.logical_or.reduceat(visible, begin)  # the line end isn't visible
        self.begin, self.end, self.row, self.number = begin[use], end[use], row[use], number[use]
        self.first_char, self.last_char = before[self.begin], before[self.end]
        self.hashes = SubstringHashes(self.data)
        self.line_hash = self.hashes.of(self.begin, self.end).view(np.int64)

    def shingles(self, use: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the character shingles of the chosen lines, and where each line's begin."""
        count = self.last_char[use] - self.first_char[use] - size + 1
        starts = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(starts[-1]) + np.repeat(self.first_char[use] - starts[:-1], count)
        return self.hashes.of(self.chars[at], self.chars[at + size]), starts  # a line end follows the last character


def _bands(text: str, shingle: int):
    """Band key and line hash of the different lines in each piece of a batch."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            lines = Lines(batch.column(text), shingle)
            _, use = np.unique(lines.line_hash, return_index=True)
            if not len(use):
                continue
            hashes, starts = lines.shingles(use, shingle)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            keys, product = [], np.empty_like(short)
            for band in range(BANDS):
                key = np.full(len(use), band, np.uint64)
                for factor in FACTORS[band * ROWS : (band + 1) * ROWS]:
                    key = mix(key ^ np.minimum.reduceat(np.multiply(short, factor, out=product), starts[:-1]))
                keys.append(key)
            yield link_batch(np.concatenate(keys).view(np.int64), np.tile(lines.line_hash[use], BANDS))

    return bands


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by band key and line: those of groups with several lines, and a hash of each group's set of lines."""
    for batch in whole_groups(batches):
        keys, lines = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])])
        keys, lines = keys[new], lines[new]
        start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(np.append(start, len(keys)))
        same = np.repeat(np.add.reduceat(mix(lines.view(np.uint64)), start), size)
        keep = np.repeat(size > 1, size)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (keys, lines, same.view(np.int64))], names=["a", "b", "lines"])


#: Bits of the filter that spares most other lines a shuffle. Its size is fixed, so a larger corpus only spares fewer.
FILTER_BITS = 1 << 24


def line_filter(lines: DataFrame) -> np.ndarray:
    """A bitmap in which the bit of every line hash in column ``b`` is set."""
    bit = F.pmod("b", F.lit(FILTER_BITS))
    words = lines.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(b, {FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(FILTER_BITS >> 6, np.int64)
    for word, bits in words.collect():
        out[word] = bits
    return out.view(np.uint8)


def _places(bitmap: np.ndarray):
    """Document, number and hash of every line; also its text, once in a piece of a batch, if it passes the filter."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text", PIECE_BYTES):
            lines = Lines(batch.column("_text"), 1)
            _, use = np.unique(lines.line_hash, return_index=True)
            bit = lines.line_hash[use] & (FILTER_BITS - 1)
            use = use[(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)]
            content = np.full(len(lines.line_hash), None, object)
            for k in use.tolist():
                content[k] = lines.data[lines.begin[k] : lines.end[k]].tobytes()
            row = pa.array(lines.row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_key").take(row), batch.column("_doc").take(row), pa.array(lines.number.astype(np.int32)),
                    pa.array(lines.line_hash), pa.array(content, pa.binary()).cast(pa.string()),
                ],
                names=["_key", "_doc", "number", "line", "content"],
            )

    return places


def similar_links(names: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity reaches the limit; sets hold sorted, different hashes."""
    links: list[tuple[int, int]] = []
    left = np.arange(len(sets))
    sizes = np.array([len(x) for x in sets])
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            # Sets of too different a size can't be similar.
            near = left[np.minimum(sizes[left], sizes[one]) >= similarity * np.maximum(sizes[left], sizes[one])]
            if not len(near):
                continue
            joined = np.concatenate([sets[k] for k in near])
            at = np.minimum(np.searchsorted(sets[one], joined), sizes[one] - 1)
            shared = np.add.reduceat(sets[one][at] == joined, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
            near = near[shared >= similarity * (sizes[near] + sizes[one] - shared) - 1e-9]
            links += [(int(names[one]), int(names[k])) for k in near]
            reached += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    return links


def similar_pairs(hashes: np.ndarray, starts: np.ndarray, first: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the sets number ``first`` and ``first + 1`` are similar, for many such pairs at once."""
    sides = []
    for k in (first, first + 1):
        count = starts[k + 1] - starts[k]
        pair = np.repeat(np.arange(len(k), dtype=np.uint64), count)
        at = np.arange(len(pair)) + np.repeat(starts[k] - np.cumsum(count) + count, count)
        sides.append(np.unique(pair << np.uint64(40) | hashes[at] >> np.uint64(24)))
    both = np.intersect1d(*sides, assume_unique=True)
    a, b, shared = (np.bincount((x >> np.uint64(40)).astype(np.int64), minlength=len(first)) for x in (*sides, both))
    return shared >= similarity * (a + b - shared) - 1e-9


def _compare(similarity: float, shingle: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(pieces(batches, "content", PIECE_BYTES)):
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            names = batch.column(1).to_numpy(zero_copy_only=False)
            lines = Lines(batch.column(2), shingle)
            hashes, starts = lines.shingles(np.arange(len(names)), shingle)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            size = np.diff(np.append(first, len(keys)))
            two = first[size == 2]
            two = two[similar_pairs(hashes, starts, two, similarity)]
            links = list(zip(names[two].tolist(), names[two + 1].tolist(), strict=True))
            for at, count in zip(first[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                sets = [np.unique(hashes[starts[k] : starts[k + 1]]) for k in range(at, at + count)]
                links += similar_links(names[at : at + count], sets, similarity)
            yield link_batch([a for a, _ in links], [b for _, b in links])

    return lambda batches: merge_links(compare(batches))


def band_groups(documents: DataFrame, text: str, shingle: int) -> DataFrame:
    """Band key ``a`` and line hash ``b`` of all lines that share a band with a different one."""
    rows = documents.select(text).mapInArrow(_bands(text, shingle), LINK_SCHEMA)
    return rows.repartition("a").sortWithinPartitions("a", "b").mapInArrow(_shared, "a bigint, b bigint, lines bigint").checkpoint()


def link_lines(groups: DataFrame, places: DataFrame, similarity: float, shingle: int, block: int) -> DataFrame:
    """Links between the hashes of different lines that are similar enough."""
    # Similar lines share several bands; groups of the same lines are compared once.
    needed = groups.groupBy("lines").agg(F.min("a").alias("a")).select("a")
    members = split_large_groups(groups.join(needed, "a").select("a", "b"), "a", "b", block)
    texts = places.where("content is not null").groupBy(F.col("line").alias("b")).agg(F.min("content").alias("content"))
    compared = members.join(texts, "b").select("a", "b", "content").repartition("a").sortWithinPartitions("a")
    return compared.mapInArrow(_compare(similarity, shingle), LINK_SCHEMA)


def repeated_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    shingle: int = SHINGLE_CHARS,
    block: int = BLOCK,
) -> DataFrame:
    """``_doc`` (a hash of key and text) and ``numbers`` of the lines to remove, for documents that have any.

    Lines are numbered from 0. Two lines are linked if their sets of character
    shingles reach the similarity, in lower-case ASCII; lines shorter than a
    shingle only if they are equal. Of each component the line in the document
    with the smallest key stays, the earliest one in it. Blank lines stay. Repeated rows count as one
    document and keep the same lines. Null and empty texts have no lines to
    remove; a null key counts as the smallest.
    """
    scratch_base(documents.sparkSession)
    content = documents.select(F.col(key).alias("_key"), F.xxhash64(key, text).alias("_doc"), F.col(text).alias("_text"))
    groups = band_groups(content, "_text", shingle)
    free_finished_shuffles(documents.sparkSession)  # the bands take more room than all that follows
    kind = documents.schema[key].dataType.simpleString()
    schema = f"_key {kind}, _doc bigint, number int, line bigint, content string"
    found = content.mapInArrow(_places(line_filter(groups)), schema).checkpoint()
    roots = connected_components(link_lines(groups, found, similarity, shingle, block))
    free_finished_shuffles(documents.sparkSession)
    place = F.struct("_key", "_doc", "number")
    first = found.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    classes = first.join(roots, first["line"] == roots["node"], "left").select("line", "first", "last", F.coalesce("component", "line").alias("root"))
    kept = classes.groupBy("root").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept <> last")
    removable = classes.join(kept, "root").select("line", "kept")
    removed = found.join(removable, "line").where(place != F.col("kept"))
    return removed.groupBy("_doc").agg(F.collect_set("number").alias("numbers"))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without repeated lines; those that lose all their text go. Other columns stay as they are."""
    removed = repeated_lines(documents, key, text, **options).select(F.col("_doc").alias("doc"), "numbers")
    joined = documents.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("doc")).join(removed, "doc", "left")
    content = F.col("row")[text]
    lines = F.filter(F.split(content, "\n"), lambda line, at: ~F.array_contains("numbers", at))
    left = F.when(F.col("numbers").isNull(), content).otherwise(F.array_join(lines, "\n"))
    kept = joined.where(F.col("numbers").isNull() | left.rlike(r"\S"))
    return kept.select(F.col("row").withField(f"`{text}`", left).alias("row")).select("row.*")


def line_report(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``key``, ``n_lines``, ``n_removed`` and the sorted numbers ``removed`` of each document row."""
    removed = repeated_lines(documents, key, text, **options)
    counts = documents.select(key, F.xxhash64(key, text).alias("_doc"), F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    numbers = F.sort_array(F.coalesce("numbers", F.array().cast("array<int>")))
    return counts.join(removed, "_doc", "left").select(key, "n_lines", F.size(numbers).alias("n_removed"), numbers.alias("removed"))
