"""Rules on repetition within a document, and on lines that recur across the documents of a host.

The text is read once: each document leaves its counts and the hashes of its
lines. Lines are then counted by host, those in too many of its documents are
taken out, and documents that keep too little are rejected. All of it is column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from aqilake.session import scratch_base

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30
#: A line is boilerplate if it lies in more different documents of a host than this, however large the host is.
MOST_DOCUMENTS = 6
#: A document is depleted if it keeps less than this share of its characters.
LEAST_KEPT = 0.3

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def repeated_words(words: DataFrame, column: str, window: int = REPEAT_WINDOW) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in runs of ``window`` words that occur twice or more in ``column``."""
    run = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - window),
        lambda at: F.xxhash64(*(F.get("_hashes", at + k) for k in range(window))),
    )
    none = F.array().cast("array<bigint>")
    pair = F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))
    same = lambda other, run: F.coalesce(F.get("_sorted", other)["run"] == run["run"], F.lit(False))
    again = F.filter("_sorted", lambda run, at: same(at - 1, run) | same(at + 1, run))
    places = F.sort_array(F.transform(again, lambda run: run["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))
    covered = F.aggregate(
        places,
        start,
        lambda done, at: F.struct(
            (at + window).alias("end"), (done["total"] + at + window - F.greatest(done["end"], at)).alias("total")
        ),
        lambda done: done["total"],
    )
    return (
        words.withColumn("_hashes", F.transform(column, lambda word: F.xxhash64(word)))
        .withColumn("_runs", F.when(F.size("_hashes") > window, run).otherwise(none))
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(pair)))
        .withColumn("n_repeat_words", F.when(F.col("_sorted").isNull(), F.lit(0).cast("bigint")).otherwise(covered))
        .drop("_hashes", "_runs", "_sorted")
    )


def host_hash(host: str) -> Column:
    """Hosts are compared as they are; a null host is one host."""
    return F.coalesce(F.xxhash64(host), F.lit(0))


def line_hash(line: Column) -> Column:
    """Lines are compared in lower case without outer spaces."""
    return F.xxhash64(F.lower(F.trim(line)))


def visible_lines(text: str) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def document_counts(documents: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Counts of each document, ``content`` (a hash of its text) and ``lines``: hash and characters of its normalised lines."""
    content = F.coalesce(F.col(text), F.lit(""))
    read = documents.select(key, F.col(host).alias("host"), content.alias("_text")).select(
        key,
        "host",
        F.array_remove(F.split("_text", SPACES), "").alias("_words"),
        visible_lines("_text").alias("_lines"),
        F.xxhash64("_text").alias("content"),
        (F.length("_text") - F.length(F.regexp_replace("_text", f"[{SYMBOLS}]+", ""))).cast("bigint").alias("n_symbols"),
    )
    letters = F.aggregate("_words", F.lit(0).cast("bigint"), lambda total, word: total + F.length(word))
    normal = F.transform("_lines", lambda line: F.struct(line_hash(line).alias("line"), F.length(F.trim(line)).alias("chars")))
    return repeated_words(read, "_words").select(
        key,
        "host",
        "content",
        F.size("_words").cast("bigint").alias("n_words"),
        letters.alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        normal.alias("lines"),
    )


def common_lines(lines: DataFrame, most_documents: int) -> DataFrame:
    """``host`` and ``line`` of the lines in too many documents of their host.

    ``lines`` has ``host``, ``content`` and ``line``. Documents of equal text count
    once, so that copies of a whole document don't make its lines common.
    """
    counts = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("documents"))
    return counts.where(F.col("documents") > most_documents).select("host", "line")


def line_frequency_rules(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    most_documents: int = MOST_DOCUMENTS,
    least_kept: float = LEAST_KEPT,
) -> DataFrame:
    """Counts and verdict of each document row.

    ``key``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words``; ``base_failed`` (too few words
    or too many in repeated runs); ``common_chars`` (characters in lines that too
    many documents of the host share) and ``kept``, false if the rules on the
    document itself fail or the common lines leave too little of it.

    Hosts are compared as they are; a null host is one host. Lines are compared
    in lower case without outer spaces. Null and empty texts have zero counts
    and fail. Repeated rows each get a row, but count as one document of the host.
    """
    scratch_base(documents.sparkSession)
    known = document_counts(documents, key, text, host).withColumn("host", host_hash("host"))
    counts = known.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    one = counts.select("_row", "host", F.explode("lines").alias("_line")).select("_row", "host", "_line.line", "_line.chars")
    common = common_lines(counts.select("host", "content", F.explode("lines.line").alias("line")), most_documents)
    lost = one.join(common, ["host", "line"], "left_semi").groupBy("_row").agg(F.sum("chars").alias("common_chars"))
    total = F.aggregate("lines", F.lit(0).cast("bigint"), lambda done, x: done + x["chars"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    removed = F.coalesce("common_chars", F.lit(0).cast("bigint"))
    return counts.join(lost, "_row", "left").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (total - removed >= least_kept * total)).alias("kept"),
        removed.alias("common_chars"),
    )


def drop_common_lines(
    documents: DataFrame, text: str = "text", host: str = "source", most_documents: int = MOST_DOCUMENTS
) -> DataFrame:
    """The documents without the lines that too many documents of their host share.

    Every row stays, also one that loses all its lines; ``line_frequency_rules``
    tells which documents keep too little. Other columns stay as they are.
    """
    scratch_base(documents.sparkSession)
    names = {"_host": host_hash(host), "_content": F.xxhash64(text)}
    hashes = F.explode(F.transform(visible_lines(text), line_hash)).alias("line")
    lines = documents.select(names["_host"].alias("host"), names["_content"].alias("content"), hashes).distinct().checkpoint()
    lost = lines.join(common_lines(lines, most_documents), ["host", "line"], "left_semi").groupBy("host", "content")
    lost = lost.agg(F.collect_set("line").alias("_common")).withColumnsRenamed({"host": "_host", "content": "_content"})
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_common", line_hash(line))), "\n")
    joined = documents.withColumns(names).join(lost, ["_host", "_content"], "left")
    return joined.withColumn(text, F.when(F.col("_common").isNull(), F.col(text)).otherwise(left)).select(documents.columns)
