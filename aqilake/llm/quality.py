"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a Gaussian over transformed text statistics,
with a covariance shrunk towards its diagonal. A document's score is the
probability of the good class by the difference of the two log densities, whose
Mahalanobis distances use one Cholesky factor per class. The text is read once;
means and covariances are sums over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aqilake.llm.textbytes import SubstringHashes, pieces, utf8
from aqilake.session import scratch_base

STATISTICS = (
    "words", "word_bytes", "distinct_words", "repeated_neighbours", "upper_case", "digits", "marks_in_words",
    "odd_symbols", "lines_per_word", "distinct_lines", "lone_symbols",
)
SHRINKAGE = 0.1
THRESHOLD = 0.3
PIECE_BYTES = 1 << 20


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SPACE, UPPER, DIGIT = _class(" \t\n\v\f\r"), _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789")
SENTENCE_MARK, SYMBOL = _class(".,;:!?'\"()-"), _class("#*$%&|<>{}[]\\^~")


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _distinct(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Different hashes per row number."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])[: len(rows)]
    return np.bincount(rows[new], minlength=count)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text, in the order of ``STATISTICS``; null counts as empty."""
    raw, starts = utf8(column)
    count = len(starts) - 1
    data = np.full(len(raw) + count, 10, np.uint8)  # a line end after each text
    keep = np.ones(len(data), bool)
    keep[starts[1:] + np.arange(count)] = False
    data[keep] = raw
    ends = starts[1:] + np.arange(1, count + 1)
    hashes = SubstringHashes(data)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[np.concatenate([[0], ends])])

    begin, end = _runs(~SPACE[data])
    row = np.searchsorted(ends, begin, "right")
    word = hashes.of(begin, end)
    words = np.bincount(row, minlength=count)
    again = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    line_begin, line_end = _runs(data != 10)
    line_row = np.searchsorted(ends, line_begin, "right")
    lines = np.bincount(line_row, minlength=count)
    solid = total(~SPACE[data])
    last = data[np.maximum(end - 1, 0)]
    per_word, per_byte = 1 / (words + 30), 1 / (solid + 200)  # short texts tell less
    shares = {
        "words": np.log1p(words),
        "word_bytes": np.log1p((solid + 200) * per_word),
        "distinct_words": _distinct(row, word, count) / np.sqrt(words + 1),
        "repeated_neighbours": np.bincount(row[1:][again], minlength=count) * per_word,
        "upper_case": total(UPPER[data]) * per_byte,
        "digits": total(DIGIT[data]) * per_byte,
        "marks_in_words": np.bincount(row, SENTENCE_MARK[last], minlength=count) * per_word,
        "odd_symbols": total(SYMBOL[data]) * per_byte,
        "lines_per_word": lines * per_word,
        "distinct_lines": (_distinct(line_row, hashes.of(line_begin, line_end), count) + 10) / (lines + 10),
        "lone_symbols": np.bincount(row, SYMBOL[last] & (end - begin == 1), minlength=count) * per_word,
    }
    plain = {"words", "word_bytes", "distinct_words", "distinct_lines"}
    return np.stack([shares[n] if n in plain else np.log(shares[n] + 0.01) for n in STATISTICS], axis=1)


def document_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the array ``statistics`` of each document row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            rows = text_statistics(batch.column(text))
            flat = pa.array(rows.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat)
            yield pa.RecordBatch.from_arrays([batch.column(key), lists], names=[key, "statistics"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(measure, f"`{key}` {kind}, statistics array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor of the covariance and half its log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    @classmethod
    def from_moments(cls, moments: dict[int, np.ndarray], shrinkage: float) -> QuadraticDiscriminant:
        """``moments``: for each class the sum of x x' over rows x that end in a 1."""
        total = sum(m[-1, -1] for m in moments.values())
        classes = []
        for label in (0, 1):
            sums = moments[label]
            n = sums[-1, -1]
            mean = sums[-1, :-1] / n
            covariance = sums[:-1, :-1] / n - np.outer(mean, mean)
            spread = np.diag(np.maximum(np.diag(covariance), 0) + 1e-4)
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
            classes.append((float(np.log(n / total)), mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
        return cls(tuple(classes))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = [
            prior - half - 0.5 * np.square((rows - mean) @ inverse.T).sum(axis=1) for prior, mean, inverse, half in self.classes
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(statistics: DataFrame, label: str, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant | float:
    """Fit the classes to all rows whose ``label`` is 0 or 1; if one is missing, return the share of 1 (0.5 without labels)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(STATISTICS) + 1
        total = np.zeros((2, size, size))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size - 1)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = rows[labels == k]
                total[k] += own.T @ own
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "value"])

    known = statistics.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("int"))
    size = len(STATISTICS) + 1
    moments = np.zeros(2 * size * size)
    for cell, value in known.mapInArrow(sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect():
        moments[cell] = value
    by_class = dict(enumerate(moments.reshape(2, size, size)))
    rows = [by_class[k][-1, -1] for k in (0, 1)]
    return QuadraticDiscriminant.from_moments(by_class, shrinkage) if all(rows) else (rows[1] / sum(rows) if any(rows) else 0.5)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: ``label`` 1 is likelier) of each document row.

    ``learn_from`` is a condition on ``key`` for the labelled rows to learn from;
    all others are scored only. Null texts count as empty and get a score. Null
    labels and keys teach nothing. Repeated documents each get a row and count as
    often. If a class has no labelled document, every score is the share of
    class 1 among the labels, 0.5 without any.
    """
    scratch_base(documents.sparkSession)
    statistics = document_statistics(documents, key, text).checkpoint()
    known = labels.select(key, F.col(label).alias("_label")).where("_label is not null").distinct()
    taught = statistics.join(known, key)
    model = fit(taught if learn_from is None else taught.where(learn_from), "_label", shrinkage)
    if isinstance(model, float):
        return statistics.select(key, F.lit(model).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(model.score(rows))], names=[key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return statistics.mapInArrow(score, f"`{key}` {kind}, score double")


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", **options) -> DataFrame:
    """The documents that score at least ``threshold``; columns stay as they are."""
    bad = score_quality(documents, labels, key=key, **options).where(F.col("score") < threshold).select(key).distinct()
    return documents.join(bad, key, "left_anti").select(documents.columns)
