"""Benchmark decontamination with a positional inverted index sharded by document.

Every task indexes the documents it holds: for each benchmark term the sorted
list of positions where it occurs. A benchmark phrase is looked up from its
rarest term: that term's positions are shifted to where the phrase would start,
then intersected with the shifted list of the next rarest term, and so on. The
index never leaves its task, so nothing is shuffled, however many documents
share a passage. The phrases are the query set; they are sent to the tasks in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aqilake.llm.textbytes import SubstringHashes, pieces, utf8
from aqilake.session import scratch_base

WINDOW = 10
#: Benchmark text that is sent to the tasks at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20

#: ASCII letters in lower case and digits stay, other ASCII becomes a space, bytes of other characters stay.
WORD_BYTES = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8
)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word, and where each row's words start (one more entry than rows)."""
    raw, starts = utf8(column)
    data = np.full(len(raw) + len(starts), 32, np.uint8)  # a space between rows
    gaps = starts + np.arange(len(starts))
    keep = np.ones(len(data), bool)
    keep[gaps] = False
    data[keep] = WORD_BYTES[raw]
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    return SubstringHashes(data).of(begin, end), np.searchsorted(begin, gaps)


def benchmark_phrases(items: list[tuple[object, str | None]], window: int) -> dict[str, np.ndarray]:
    """Every distinct phrase of ``window`` consecutive words; an item with fewer words is one phrase.

    Returns the phrases' terms (0 pads short ones), lengths, and which items each phrase belongs to.
    """
    hashes, starts = words(pa.array([text for _, text in items], pa.string()))
    phrases: dict[bytes, tuple[int, set[int]]] = {}
    for k in range(len(items)):
        own = hashes[starts[k] : starts[k + 1]]
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            phrases.setdefault(own[at : at + size].tobytes(), (size, set()))[1].add(k)
    terms = np.zeros((len(phrases), window), np.uint64)
    for row, key in enumerate(phrases):
        own = np.frombuffer(key, np.uint64)
        terms[row, : len(own)] = own
    owners = [sorted(x) for _, x in phrases.values()]
    return {
        "terms": terms,
        "sizes": np.array([n for n, _ in phrases.values()], np.int64),
        "owners": np.array([k for x in owners for k in x], np.int64),
        "owner_starts": np.cumsum([0, *map(len, owners)]),
    }


class PositionalIndex:
    """Sorted positions of each benchmark term in one shard of documents."""

    def __init__(self, vocabulary: np.ndarray, hashes: np.ndarray, starts: np.ndarray, longest: int) -> None:
        term = np.searchsorted(vocabulary, hashes)
        known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes)
        document = np.searchsorted(starts, known, "right") - 1
        position = known + document  # a gap between documents, so that no phrase crosses them
        order = np.argsort(term[known], kind="stable")
        self.span = len(hashes) + len(starts) + longest  # beyond the last word of any phrase
        self.postings = term[known][order] * self.span + position[order]
        self.counts = np.bincount(term[known], minlength=len(vocabulary))
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.document_starts = starts + np.arange(len(starts))

    def has(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Whether the term's list holds the position."""
        key = term * self.span + position
        at = np.minimum(np.searchsorted(self.postings, key), len(self.postings) - 1)
        return (position >= 0) & (self.postings[at] == key)

    def near(self, term: np.ndarray, position: np.ndarray, reach: int) -> np.ndarray:
        """Whether the term's list holds a position at most ``reach`` away in the same document."""
        document = np.searchsorted(self.document_starts, position, "right") - 1
        low = np.maximum(position - reach, self.document_starts[document])
        high = np.minimum(position + reach, self.document_starts[document + 1] - 1)
        return np.searchsorted(self.postings, term * self.span + low) < np.searchsorted(self.postings, term * self.span + high, "right")

    def search(self, terms: np.ndarray, sizes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number and start of each exact match, then the (phrase, rarest-term position) pairs of near ones.

        ``terms`` holds term numbers, -1 beyond a phrase's size.
        """
        used = terms >= 0
        frequency = np.where(used, self.counts[np.maximum(terms, 0)], np.iinfo(np.int64).max)
        by_rarity = np.argsort(frequency, axis=1, kind="stable")
        live = np.flatnonzero(frequency.all(axis=1))
        rarest = terms[live, by_rarity[live, 0]]
        repeat = self.counts[rarest]
        phrase = np.repeat(live, repeat)
        within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        found = self.postings[np.repeat(self.starts[rarest], repeat) + within] % self.span
        start, exact_phrase = found - by_rarity[phrase, 0], phrase
        near_phrase, near_at = phrase, found
        for step in range(1, terms.shape[1]):
            column = by_rarity[exact_phrase, step]
            term = terms[exact_phrase, column]
            ok = (term < 0) | self.has(np.maximum(term, 0), start + column)
            exact_phrase, start = exact_phrase[ok], start[ok]
            term = terms[near_phrase, by_rarity[near_phrase, step]]
            ok = (term < 0) | self.near(np.maximum(term, 0), near_at, reach)
            near_phrase, near_at = near_phrase[ok], near_at[ok]
        return exact_phrase, start, np.stack([near_phrase, near_at])


def _searcher(names: list, phrases: dict[str, np.ndarray], key: str, text: str, reach: int):
    vocabulary = np.unique(phrases["terms"][np.arange(phrases["terms"].shape[1]) < phrases["sizes"][:, None]])
    used = np.arange(phrases["terms"].shape[1]) < phrases["sizes"][:, None]
    terms = np.where(used, np.searchsorted(vocabulary, phrases["terms"]), -1)
    owners, owner_starts, sizes = phrases["owners"], phrases["owner_starts"], phrases["sizes"]

    def items_of(found: np.ndarray, document: np.ndarray, rows: int) -> list[list]:
        pairs = np.unique(np.stack([document, found]), axis=1) if len(found) else np.zeros((2, 0), np.int64)
        out: list[set] = [set() for _ in range(rows)]
        for d, p in pairs.T.tolist():
            out[d].update(owners[owner_starts[p] : owner_starts[p + 1]].tolist())
        return [[names[k] for k in sorted(x)] for x in out]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, SHARD_BYTES):
            hashes, starts = words(batch.column(text))
            rows = batch.num_rows
            ranges: list[list] = [[] for _ in range(rows)]
            exact = near = [[] for _ in range(rows)]
            if len(hashes) and len(vocabulary):
                index = PositionalIndex(vocabulary, hashes, starts, terms.shape[1])
                if len(index.postings):
                    phrase, at, close = index.search(terms, sizes, reach)
                    document = np.searchsorted(index.document_starts, at, "right") - 1
                    exact = items_of(phrase, document, rows)
                    near = items_of(close[0], np.searchsorted(index.document_starts, close[1], "right") - 1, rows)
                    change = np.zeros(index.span + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + sizes[phrase], -1)
                    edge = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)])))
                    for begin, end in edge.reshape(-1, 2).tolist():
                        d = int(np.searchsorted(index.document_starts, begin, "right") - 1)
                        ranges[d].append({"start": begin - int(index.document_starts[d]), "length": end - begin})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                    pa.array(exact, pa.list_(pa.string())),
                    pa.array(near, pa.list_(pa.string())),
                ],
                names=[key, "n_words", "hits", "phrase_items", "near_items"],
            )

    return search


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list]:
    """The benchmark's items in blocks of bounded size, streamed to the driver one partition at a time."""
    block, size = [], 0
    for name, content in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        block.append((name, content))
        size += len(content or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    reach: int = WINDOW + 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where each document repeats a benchmark phrase.

    One row per document row: ``key``, ``n_words``, ``hits`` (maximal runs of
    word positions inside exact phrase matches), ``phrase_items`` (items with an
    exact phrase) and ``near_items`` (items with a phrase whose words all lie at
    most ``reach`` words from an occurrence of its rarest word, in any order).

    Words are runs of letters and digits in lower-case ASCII; all characters
    beyond ASCII count as letters. A phrase is ``window`` consecutive words of an
    item; an item with fewer words is one phrase. Null and empty texts have no
    words and match nothing. Repeated document rows each get their row; repeated
    items count once; items with a null id are ignored. An empty benchmark leaves all documents without
    hits. A benchmark over ``block_bytes`` is searched in several passes, whose
    results are joined row by row.
    """
    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, {FOUND}"
    source = documents.select(key, text)
    blocks = _blocks(benchmark.where(F.col(item).isNotNull()), item, item_text, block_bytes)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return source.mapInArrow(_searcher([name for name, _ in first], benchmark_phrases(first, window), key, text, reach), schema)

    # Each pass adds to the rows that the one before it stored, so that only one block is in use.
    scratch_base(documents.sparkSession)
    nothing = F.array()
    rows = source.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        nothing.cast(RUNS).alias("hits"), *(nothing.cast("array<string>").alias(c) for c in ("phrase_items", "near_items")))
    for block in chain((first, second), blocks):
        search = _searcher([name for name, _ in block], benchmark_phrases(block, window), "key", "text", reach)
        passed = rows.mapInArrow(_beside(search), f"key {kind}, text string, {FOUND}, had struct<hits: {RUNS}, phrase_items: array<string>, near_items: array<string>>")
        joined = {c: F.array_distinct(F.concat(f"had.{c}", c)) for c in ("phrase_items", "near_items")}
        rows = passed.withColumns(joined | {"hits": join_runs(F.concat("had.hits", "hits"))}).drop("had").checkpoint()
    return rows.select(F.col("key").alias(key), "n_words", "hits", "phrase_items", "near_items")


RUNS = "array<struct<start: bigint, length: bigint>>"
FOUND = f"n_words bigint, hits {RUNS}, phrase_items array<string>, near_items array<string>"


def _beside(search: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Put what a search finds in each row beside the row's text and what earlier searches found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for found in search(iter([batch.select(["key", "text"])])):
                own = batch.slice(start, found.num_rows)
                start += found.num_rows
                had = pa.StructArray.from_arrays([own.column(c) for c in EARLIER], names=EARLIER)
                yield pa.RecordBatch.from_arrays(
                    [own.column("key"), own.column("text"), *(found.column(c) for c in ("n_words", *EARLIER)), had],
                    names=["key", "text", "n_words", *EARLIER, "had"])

    return run


EARLIER = ["hits", "phrase_items", "near_items"]


def join_runs(hits):
    """Sorted, overlapping runs joined into maximal ones."""
    kind = "array<struct<start: bigint, length: bigint>>"

    def add(done, run):
        last = F.element_at(done, -1)
        end = F.greatest(last["start"] + last["length"], run["start"] + run["length"])
        longer = F.array(F.struct(last["start"].alias("start"), (end - last["start"]).alias("length")))
        return F.when(
            (F.size(done) > 0) & (run["start"] <= F.get(done, F.size(done) - 1)["start"] + F.get(done, F.size(done) - 1)["length"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), longer),
        ).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(hits), F.array().cast(kind), add)


def contamination_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts and a digest of what ``find_contamination`` returned, one row per document."""
    items = F.array_sort(F.array_distinct("phrase_items"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["length"])
    return found.select(
        key,
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size(F.array_distinct("near_items")).cast("bigint").alias("n_near_items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, most_share: float = 0.0, **options) -> DataFrame:
    """The documents whose share of words inside benchmark phrases is at most ``most_share``.

    Columns and repeated rows stay as they are. Documents without words are kept.
    """
    found = find_contamination(documents, benchmark, **options)
    key = options.get("key", "doc_id")
    digest = contamination_digest(found, key)
    bad = digest.where(F.col("n_hit") > most_share * F.col("n_words")).select(key).distinct()
    return documents.join(bad, key, "left_anti").select(documents.columns)
