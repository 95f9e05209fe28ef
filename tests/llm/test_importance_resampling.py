"""Importance resampling against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pyarrow as pa

from aqilake.llm import importance_resampling

DOCUMENTS = "doc_id bigint, text string, score string, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def buckets(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain(documents: list, target: list) -> list[tuple]:
    corpus, wanted = [0] * 10000, [0] * 10000
    for texts, counts in ((documents, corpus), (target, wanted)):
        for row in texts:
            for b in buckets(row[1])[1]:
                counts[b] += 1
    S, T = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((t + 1) * (S + 10000) / ((s + 1) * (T + 10000)))) for s, t in zip(corpus, wanted)]
    out = []
    for key, text, *_ in documents:
        words, found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        out.append((key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[: 25 * len(order) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in out)


def test_matches_a_plain_version(spark, odd):
    documents = [(r.doc_id, r.text, "x", None) for r in spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]).collect()]
    documents += [(10**9 + k, t, None, "x") for k, t in enumerate([None, "", "?!", "Ünï " * 30, "word " * 90_000, "x" * 70_000 + " end"])]
    target = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    found = importance_resampling.resample(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(target, "item_id string, text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain(documents, target)
    drawn = importance_resampling.draw_documents(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(target, "item_id string, text string"))
    assert drawn.columns == ["doc_id", "text", "score", "rank"] and drawn.count() == found.where("rank is not null").count() > 0


def test_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    text = " ".join(f"word{k}" for k in range(30))
    some = spark.createDataFrame([(1, text, None, None)] * 8 + [(None, text, None, None)], DOCUMENTS)
    assert importance_resampling.resample(nothing, some).count() == 0
    found = importance_resampling.resample(some, nothing).collect()
    assert len(found) == 9 and sorted(r.rank for r in found if r.rank) == [1, 2]


def test_slices_of_a_column():
    texts = ["One TWO three", None, "ÉÉ two", "", "Four four FOUR"]
    column = pa.array(texts * 4).slice(7, 9)
    found, rows, _ = importance_resampling.text_features(column)
    expected = [(row, b) for row, text in enumerate(column.to_pylist()) for b in buckets(text)[1]]
    assert sorted(zip(rows.tolist(), found.tolist())) == sorted(expected)
