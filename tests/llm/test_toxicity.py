"""Toxicity scores on held-out documents and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from aqilake.llm import queries, toxicity

NOTHING_LEARNED = toxicity.LearnedLexicon(np.zeros(0, np.uint64), np.zeros(0))


def test_disguised_words_are_counted():
    texts = ["You IDIOT!!", "an 1d10t", "i-d-i-o-t, b c d", "what an id**t", "you all do well", None, "", "two idiots"]
    rows = toxicity.toxicity_features(pa.array(["skipped", *texts]).slice(1), NOTHING_LEARNED)
    counts = np.rint(np.expm1(rows[:, :6])).astype(int).tolist()
    assert [[k for k, n in enumerate(row) for _ in range(n)] for row in counts] == [[0], [3], [4], [5], [], [], [], [0]]


def test_isotonic_curve_rises_and_keeps_the_mean():
    pick = np.random.default_rng(3)
    margins = pick.normal(size=500).round(1)
    labels = (pick.random(500) < 1 / (1 + np.exp(-margins))).astype(float)
    at, chance = toxicity.isotonic(margins, labels)
    assert (np.diff(chance) >= 0).all() and (np.diff(at) >= 0).all()
    assert abs(np.interp(margins, at, chance).mean() - labels.mean()) < 1e-9


def test_held_out_documents(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("toxic is not null")
    found = queries.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted for r in found if r.toxic == 1]) > 0.9
    assert np.mean([r.predicted for r in found if r.toxic == 0]) < 0.01


def test_odd_rows(spark):
    rows = [(k, text, "clash") for k, text in enumerate([None, "", " \n ", "é", "all is well " * 9000, "you idiot"])]
    documents = spark.createDataFrame([*rows, rows[5], (None, "you moron", "clash")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(5, 1), (4, 0), (3, None), (None, 1)], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(documents, labels).where("score between 0 and 1").count() == 8
    assert {r.score for r in toxicity.score_toxicity(documents, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0
    assert toxicity.drop_toxic(documents, labels, threshold=2).columns == documents.columns
