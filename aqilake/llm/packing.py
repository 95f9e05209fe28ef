"""Packing documents into fixed-length training sequences of balanced attention cost.

A sequence's cost is the sum over its pieces of a linear and a quadratic term in
their lengths (attention stays within a document). Tasks pack what they hold, in
batches of bounded size: whole sequences are cut off long documents first, then
the rest goes, longest first, to the cheapest sequence with room. What fits
nowhere is cut over the remaining gaps, so that only the last sequence of a task
could need padding; it is split into lengths that are powers of two, which need
none. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aqilake.llm.textbytes import pieces

CAPACITY = 2048
END_OF_TEXT = 1
#: Tokens that a task packs together; the memory of a task follows from it.
BATCH_TOKENS = 1 << 20
#: Texts tokenised at once.
TEXT_BYTES = 2 << 20
#: The byte-level split into words, numbers, marks and white space that the vocabulary was made with.
WORD_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer's JSON file, for the faster of the two public encoders.

    Ids in such a vocabulary follow the order of merges, which is all that the encoder needs.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {x["content"]: x["id"] for x in saved["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def attention_cost(length: np.ndarray | int, linear: float = 1.0, quadratic: float = 1 / 1024):
    """Estimated cost of a piece: work for each token, and for each pair of tokens in it."""
    return linear * length + quadratic * length * length


def plan_sequences(lengths: np.ndarray, capacity: int, last: bool) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of these lengths to sequences: (document, start, length, sequence, offset) of each piece.

    Documents left over after the last full sequence are not dealt, unless
    ``last``; then they fill sequences whose lengths are powers of two.
    """
    out: list[tuple[int, int, int, int, int]] = []
    total, used = int(lengths.sum()), 0
    full = lengths // capacity
    for d in np.flatnonzero(full).tolist():
        for k in range(int(full[d])):
            out.append((d, k * capacity, capacity, used, 0))
            used += 1
    begun, rest = full * capacity, lengths % capacity
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    sizes = [capacity] * (int(rest.sum()) // capacity)
    tail = total % capacity
    if last:
        sizes += [1 << k for k in range(capacity.bit_length(), -1, -1) if tail >> k & 1]
    room, cost = np.array(sizes, np.int64), np.zeros(len(sizes))
    uncut: list[int] = []
    for d in order.tolist():
        n = int(rest[d])
        fits = room >= n
        if not fits.any():
            uncut.append(d)
            continue
        k = int(np.argmin(np.where(fits, cost, np.inf)))
        out.append((d, int(begun[d]), n, used + k, sizes[k] - int(room[k])))
        room[k] -= n
        cost[k] += attention_cost(n)
    gaps = iter(np.flatnonzero(room).tolist())
    k = next(gaps, None)
    for d in uncut:
        start, n = int(begun[d]), int(rest[d])
        while n and k is not None:
            size = min(n, int(room[k]))
            out.append((d, start, size, used + k, sizes[k] - int(room[k])))
            room[k] -= size
            start, n = start + size, n - size
            if not room[k]:
                k = next(gaps, None)
    return out


def _packer(key: str, text: str, path: str, capacity: int, batch_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        number = TaskContext.get().partitionId() << 40
        keys: list = []
        ids: list[np.ndarray] = []
        begun: list[int] = []  # tokens of the document that earlier batches have packed
        totals: list[int] = []
        held = 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal number, keys, ids, begun, totals, held
            dealt = plan_sequences(np.array([len(x) for x in ids], np.int64), capacity, last)
            rows = [
                (keys[d], begun[d] + start, n, zlib.crc32(ids[d][start : start + n]), totals[d], number + sequence, offset)
                for d, start, n, sequence, offset in dealt
            ]
            number += max((x[3] for x in dealt), default=-1) + 1
            done = np.zeros(len(ids), np.int64)
            for d, _, n, _, _ in dealt:
                done[d] += n
            left = [d for d in range(len(ids)) if done[d] < len(ids[d])]  # pieces are cut from the front
            keys, begun, totals, ids = [keys[d] for d in left], [begun[d] + int(done[d]) for d in left], [totals[d] for d in left], [ids[d][done[d] :] for d in left]
            held = sum(map(len, ids))
            columns = list(zip(*rows, strict=True)) or [[] for _ in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=piece_columns(key))

        key_type = pa.int64()
        for batch in pieces(batches, text, TEXT_BYTES):
            key_type = batch.schema.field(key).type
            for name, content in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist(), strict=True):
                own = np.append(encoder.encode_to_numpy(content or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
                keys.append(name)
                ids.append(own)
                begun.append(0)
                totals.append(len(own))
                held += len(own)
                if held >= batch_tokens:
                    yield emit(False)
        if ids:
            yield emit(True)

    return pack


def piece_columns(key: str) -> list[str]:
    return [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Deal every token of every document to sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a byte-level BPE file in JSON that every executor can read.
    One row per piece: ``key``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Each document ends with id 1. Null and empty texts are that id alone.
    Repeated rows are documents of their own. An empty table gives no rows. Other
    columns are ignored. ``capacity`` is a power of two.

    A sequence is full, or its length is a power of two; neither needs padding.
    A retried task repeats its ids and sequence numbers.
    """
    kind = documents.schema[key].dataType.simpleString()
    rest = ", ".join(f"{name} bigint" for name in piece_columns(key)[1:])
    return documents.select(key, text).mapInArrow(_packer(key, text, tokenizer, capacity, batch_tokens), f"`{key}` {kind}, {rest}")
