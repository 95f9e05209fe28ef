"""Removal of byte strings that occur more than once, in the same document or another.

A string of the limiting length counts as repeated if it also starts anywhere
else. Comparing all positions would move many times the corpus, so each window
of that length is assigned to an anchor: the position in it whose short gram has
the smallest hash. Equal windows have equal anchors, at the same offset.
Neighbouring windows with one anchor form a stretch. A stretch that occurs twice
is repeated as a whole, and a stretch whose anchor gram occurs nowhere else is
not repeated at all; both follow from hashes. Only the rest, the edges of
repeated passages, is compared by its text: its suffixes are sorted, by leading
bytes and then by a mergesort that finds the common extension of two suffixes by
binary search over prefix hashes. Neighbours that share the whole length are
verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aqilake.llm.components import deal_groups, split_large_groups, whole_groups
from aqilake.llm.textbytes import SubstringHashes, mix, pieces, utf8
from aqilake.session import scratch_base

LENGTH = 200
GRAM = 48
#: Stretches that one task holds of an anchor, as hashes and as text; larger groups are dealt out as pairs of blocks.
HASH_BLOCK, TEXT_BLOCK = 100_000, 2000
PIECE_BYTES = 1 << 20
#: Low bits of an anchor's sort key that hold its position.
PLACE = np.uint64((1 << 28) - 1)

COVERED, OPEN, HELPER = 0, 1, 2


def stretches(data: np.ndarray, starts: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First byte, end, hash and anchor hash of each stretch of windows; ``starts`` bounds the documents."""
    none = np.zeros(0, np.int64)
    count = len(data) - length + 1
    if count <= 0:
        return none, none, none, none
    hashes = SubstringHashes(data)
    grams = hashes.fixed(gram)
    least = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
    wide, span = length - gram + 1, 1
    while span * 2 <= wide:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    anchor = (np.minimum(least[:count], least[wide - span : wide - span + count]) & PLACE).astype(np.int64)
    change = np.zeros(count + 1, np.int64)  # windows that cross the end of a document
    np.add.at(change, np.clip(starts[1:] - length + 1, starts[:-1], count), 1)
    np.add.at(change, np.minimum(starts[1:], count), -1)
    inside = np.cumsum(change[:-1]) == 0
    edge = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])]))
    edge = np.union1d(edge, starts[:-1][starts[:-1] < count])
    last = np.append(edge[1:], count) - 1
    edge, last = edge[inside[edge]], last[inside[edge]]
    return edge, last + length, hashes.of(edge, last + length).view(np.int64), grams[anchor[edge]].view(np.int64)


SCHEMA = "anchor bigint, stretch bigint, _doc bigint, start bigint, end bigint, state int"
NAMES = [x.split()[0] for x in SCHEMA.split(", ")]


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=NAMES)


def _find(length: int, gram: int):
    """The stretches of each piece. Of those that it repeats, one stays with its anchor; the others are known and spread out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text", PIECE_BYTES):
            data, starts = utf8(batch.column("_text"))
            begin, end, stretch, anchor = stretches(data, starts, length, gram)
            row = np.searchsorted(starts, begin, "right") - 1
            document = batch.column("_doc").to_numpy(zero_copy_only=False)[row]
            _, first, inverse, count = np.unique(stretch, return_index=True, return_inverse=True, return_counts=True)
            again = count[inverse] > 1
            extra = again.copy()
            extra[first] = False
            anchor = np.where(extra, mix((document + begin).view(np.uint64)).view(np.int64), anchor)
            state = np.where(extra, COVERED, np.where(again, HELPER, OPEN))
            yield _rows(anchor, stretch, document, begin - starts[row], end - starts[row], state)

    return find


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle by hashes what can be; leave one stretch of each text where an anchor has several texts."""
    for batch in whole_groups(batches):
        anchor, stretch, document, begin, end, state = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        done = state == COVERED
        yield _rows(*(c[done] for c in (anchor, stretch, document, begin, end, state)))
        order = np.flatnonzero(~done)
        order = order[np.lexsort((stretch[order], anchor[order]))]
        if not len(order):
            continue
        anchor, stretch, document, begin, end, state = (c[order] for c in (anchor, stretch, document, begin, end, state))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], stretch[1:] != stretch[:-1]])
        text, group = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
        known = np.bincount(text) > 1
        known[text[state == HELPER]] = True
        covered = known[text]
        yield _rows(*(c[covered] for c in (anchor, stretch, document, begin, end)), np.full(covered.sum(), COVERED))
        several = np.bincount(group[new]) > 1
        doubtful = np.zeros(len(several), bool)
        doubtful[group[~covered]] = True
        keep = new & (several & doubtful)[group]
        yield _rows(*(c[keep] for c in (anchor, stretch, document, begin, end)), np.where(covered[keep], HELPER, OPEN))


class Suffixes:
    """Compares suffixes of one byte array over a limited length."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length, self.hashes = data, length, SubstringHashes(data)
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
        self.leading = np.zeros(len(data), np.uint64)  # the next eight bytes as a number
        for k in range(8):
            self.leading = self.leading << np.uint64(8) | padded[k : k + len(data)]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share, by binary search over prefix hashes."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << self.length.bit_length() - 1
        while step:
            longer = np.minimum(shared + step, self.length)
            same = self.hashes.of(a, a + longer) == self.hashes.of(b, b + longer)
            shared = np.where(same, longer, shared)
            step //= 2
        return shared

    def sort(self, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes sorted within groups, and whether each has the group and leading bytes of the one before."""
        lead = self.leading[at]
        order = np.lexsort((lead, group))
        at, group, lead = at[order], group[order], lead[order]
        tied = np.concatenate([[False], (group[1:] == group[:-1]) & (lead[1:] == lead[:-1])])[: len(at)]
        start = np.flatnonzero(~tied)
        size = np.diff(np.append(start, len(at)))
        first, count = np.repeat(start, size), np.repeat(size, size)
        width = 1
        while width < size.max(initial=0):
            moving = np.flatnonzero(count > width)
            base, total, one = first[moving], count[moving], at[moving]
            rank = moving - base
            right = (rank // width) % 2
            other = (rank // width + 1 - 2 * right) * width
            low, high = np.minimum(other, total), np.minimum(other + width, total)
            bottom = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:  # how many of the other block go before
                middle = (low[open_] + high[open_]) // 2
                a, b = one[open_], at[base[open_] + middle]
                shared = self.common(a, b)
                equal = shared >= self.length
                deeper = np.minimum(shared, self.length - 1)
                before = np.where(equal, right[open_] == 1, self.data[b + deeper] < self.data[a + deeper])
                low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
            place = base + (rank // (2 * width)) * 2 * width + rank % width + low - bottom
            at[place] = one
            width *= 2
        return at, tied

    def repeated(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes whose whole length another one of the group starts with."""
        at, tied = self.sort(at, group)
        pair = np.flatnonzero(tied)
        pair = pair[self.common(at[pair - 1], at[pair]) >= self.length]
        same = np.ones(len(pair), bool)
        for k in [*range(0, self.length - 8, 8), max(0, self.length - 8)]:  # equal hashes are verified by the bytes
            same &= self.leading[at[pair - 1] + k] == self.leading[at[pair] + k]
        pair = pair[same]
        return np.unique(at[np.concatenate([pair - 1, pair])])


def _compare(length: int):
    """The repeated parts of stretches with the same anchor, given by their text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches):
            keys = whole.column(0).to_numpy(zero_copy_only=False)
            bounds = np.append(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), len(keys))
            cuts = np.unique(np.append(bounds[np.searchsorted(bounds, np.arange(0, len(keys), TEXT_BLOCK))], len(keys)))
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):  # some megabytes of whole groups
                batch = whole.slice(start, stop - start)
                column = batch.column(4)
                starts = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
                data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]]
                starts = starts - starts[0]
                windows = np.diff(starts) - length + 1
                member = np.repeat(np.arange(len(windows)), windows)
                begin = np.arange(len(member)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[member]
                found = Suffixes(data, length).repeated(begin, batch.column(0).to_numpy(zero_copy_only=False)[member])
                owner = np.searchsorted(starts, found, "right") - 1
                state = batch.column(3).to_numpy(zero_copy_only=False)
                found, owner = found[state[owner] == OPEN], owner[state[owner] == OPEN]
                new = np.concatenate([[True], (np.diff(found) > 1) | (np.diff(owner) > 0)])[: len(found)]
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(found))[: len(first)] - 1
                owner = owner[first]
                offset = batch.column(2).to_numpy(zero_copy_only=False)[owner] - starts[owner]
                document = batch.column(1).to_numpy(zero_copy_only=False)[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(document), pa.array(found[first] + offset), pa.array(found[last] + length + offset)], names=["_doc", "start", "end"]
                )

    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each chosen stretch of a document."""
    for batch in pieces(batches, "_text", PIECE_BYTES):
        rows: list[tuple] = []
        for document, text, chosen in zip(*(batch.column(k).to_pylist() for k in ("_doc", "_text", "chosen")), strict=True):
            data = text.encode()
            rows += [(x["anchor"], document, x["start"], x["state"], data[x["start"] : x["end"]]) for x in chosen]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "_doc", "start", "state", "text"])


def _content(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Key, hash and text of each row. Both joins take all three columns, so that Spark deals the texts to its tasks only once."""
    return documents.select(F.col(key).alias("_key"), F.xxhash64(key, text).alias("_doc"), F.coalesce(F.col(text), F.lit("")).alias("_text"))


def repeated_ranges(documents: DataFrame, key: str, text: str, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``_doc`` (a hash of key and text) and ``ranges`` (start, end in bytes; they may overlap) of repeated strings."""
    scratch_base(documents.sparkSession)
    content = _content(documents, key, text)
    long = content.select("_doc", "_text").where(F.octet_length("_text") >= length)
    found = deal_groups(long.mapInArrow(_find(length, gram), SCHEMA), "anchor", "_doc", HASH_BLOCK).mapInArrow(_settle, SCHEMA).checkpoint()
    open_ = split_large_groups(found.where(F.col("state") != COVERED), "anchor", "_doc", TEXT_BLOCK)
    chosen = open_.groupBy("_doc").agg(F.collect_list(F.struct("anchor", "start", "end", "state")).alias("chosen"))
    texts = content.join(chosen, "_doc").mapInArrow(_cut, "anchor bigint, _doc bigint, start bigint, state int, text binary")
    edges = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), "_doc bigint, start bigint, end bigint")
    ranges = found.where(F.col("state") == COVERED).select("_doc", "start", "end").unionByName(edges)
    return ranges.groupBy("_doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeated_strings(
    documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM
) -> DataFrame:
    """Each document row without the bytes covered by any string of ``length`` bytes that also starts elsewhere.

    ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes of the UTF-8 text. All occurrences go, the
    first one too, judged on the texts as given; matches don't cross documents.
    Null texts count as empty. Repeated rows repeat each other. A cut may fall
    within a character, so ``kept`` is binary.
    """
    ranges = repeated_ranges(documents, key, text, length, gram)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text", 4 * PIECE_BYTES):
            rows = []
            for content, spans in zip(batch.column("_text").to_pylist(), batch.column("ranges"), strict=True):
                data = np.frombuffer(content.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(change, spans.values.field("start").to_numpy(), 1)
                    np.add.at(change, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(change) > 0  # the last entry is never gone
                rows.append((len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), data[~gone[:-1]].tobytes()))
            columns = zip(*rows, strict=True)
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=[key, "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = documents.schema[key].dataType.simpleString()
    joined = _content(documents, key, text).join(ranges, "_doc", "left").select("_key", "_text", "ranges")
    return joined.mapInArrow(remove, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
