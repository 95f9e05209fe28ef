"""The steps that prepare a corpus, on repeated rows, null keys and clashing columns. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aqilake.llm import decontamination, line_dedup, quality, simhash, warc

DOCUMENTS = "doc_id bigint, text string, numbers string, _doc string"


def _sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnoprstuvwy") for _ in range(pick.randint(3, 9))) for _ in range(words))


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    long = _sentence(1, 300)
    near = long.replace(long.split()[150], "changed", 1)
    rows = [
        (2, long, "a", "x"), (2, long, "a", "x"), (3, near, "b", "x"), (2, _sentence(2, 300), "c", "x"),
        (None, _sentence(3, 300), "d", "x"), (None, _sentence(3, 300), "d", "x"), (9, _sentence(3, 300), "e", "x"),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert _rows(kept) == sorted([rows[0], rows[3], rows[4]], key=str)
    assert simhash.keep_one_of_each(documents.limit(0)).count() == 0


def test_repeated_lines_go_from_documents_with_clashing_columns(spark):
    own, shared = _sentence(4, 12), _sentence(5, 12)
    rows = [(1, f"{shared}\n{own}", "7", "y"), (2, f"{shared}\n\nNew words only here", "8", "z"), (3, shared, "9", "z"), (None, None, "0", None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    kept = line_dedup.drop_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert _rows(kept) == sorted([rows[0], (2, "\nNew words only here", "8", "z"), rows[3]], key=str)


def test_benchmark_passes_give_the_result_of_one(spark):
    passage = _sentence(6, 40)
    benchmark = spark.createDataFrame([(k, " ".join(passage.split()[k : k + 15])) for k in range(0, 25, 4)], "item_id bigint, text string")
    text = f"{_sentence(7, 20)} {passage} {_sentence(8, 20)}"
    rows = [(1, text, None, None), (1, text, None, None), (1, "other", None, None), (None, passage, None, None), (None, None, None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    whole = decontamination.contamination_digest(decontamination.find_contamination(documents, benchmark))
    parts = decontamination.contamination_digest(decontamination.find_contamination(documents, benchmark, block_bytes=100))
    assert _rows(parts) == _rows(whole) and parts.count() == len(rows)
    assert sorted(r.n_hit for r in parts.collect()) == [0, 0, 39, 39, 39]
    assert _rows(decontamination.drop_contaminated(documents.where("doc_id = 1 and text = 'other'"), benchmark)) == [rows[2]]


def test_good_documents_stay_as_they_are(spark):
    good, bad = [_sentence(k, 80) + "." for k in range(10, 30)], ["### $$$ " * 60 + str(k) for k in range(20)]
    rows = [(k, text, "n", "d") for k, text in enumerate(good + bad)]
    documents = spark.createDataFrame([*rows, rows[0]], DOCUMENTS)
    labels = documents.select("doc_id", (F.col("doc_id") < 20).cast("int").alias("quality")).distinct()
    assert _rows(quality.keep_good(documents, labels)) == sorted([*rows[:20], rows[0]], key=str)


def test_archives_are_read_by_as_many_tasks_as_wrote_them(spark):
    pages = spark.range(64).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.lit("x"), 2000).alias("html"))
    archives = warc.archive_pages(pages).checkpoint()
    read = warc.read_archives(archives)
    tasks = read.groupBy(F.spark_partition_id()).count().count()
    assert read.count() == 64 and tasks == min(archives.count(), archives.rdd.getNumPartitions())
