"""Language identification by a convolutional network over bytes.

Filters of several widths run over fixed-length windows of the UTF-8 text; each
filter's largest response in a window goes to a softmax over languages. All
windows of a text are scored, and their log-probabilities averaged by length.
A filter is a table of weights by byte value and offset, so that a response is a
sum of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from aqilake.llm.textbytes import pieces, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training rows: documents per language, and windows taken from each.
DOCUMENTS_PER_LANGUAGE = 1500
WINDOWS_PER_DOCUMENT = 4
EPOCHS = 6
BATCH_WINDOWS = 512
PIECE_BYTES = 2 << 20
UNKNOWN = "und"


def cut_windows(data: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and row of every window; together they cover each row's bytes once."""
    size = np.diff(starts)
    count = -(-size // window)
    row = np.repeat(np.arange(len(size)), count)
    begin = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * window
    return begin, np.minimum(window, starts[row + 1] - begin), row


def window_bytes(data: np.ndarray, begin: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """The windows as rows of equal length, filled up with zeros."""
    at = begin[:, None] + np.arange(window)
    return np.where(np.arange(window) < length[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: dict[int, np.ndarray]  # by width: offset x byte x filter
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], random: np.random.Generator) -> ByteNetwork:
        tables = {w: random.normal(0, 0.3 / w**0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        wide = FILTERS * len(WIDTHS)
        return cls(
            languages, tables, {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
            random.normal(0, wide**-0.5, (wide, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.tables.values(), *self.biases.values(), self.weights, self.intercept]

    def features(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Each filter's largest response per window, not below zero, and where it lies."""
        best, places = [], {}
        for width, table in self.tables.items():
            span = rows.shape[1] - width + 1
            response = table[0][rows[:, :span]]
            for offset in range(1, width):
                response += table[offset][rows[:, offset : offset + span]]
            places[width] = response.argmax(axis=1)
            best.append(np.take_along_axis(response, places[width][:, None], axis=1)[:, 0] + self.biases[width])
        return np.maximum(np.hstack(best), 0), places

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """As ``features``, without the places and with two offsets looked up at once."""
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        best = []
        for width, table in self.tables.items():
            span = rows.shape[1] - width + 1
            response = None
            for offset in range(0, width, 2):
                if offset + 1 < width:
                    joint = self._joint(width, offset)
                    part = joint.take(pairs[:, offset : offset + span], axis=0)
                else:
                    part = table[offset].take(rows[:, offset : offset + span], axis=0)
                response = part if response is None else np.add(response, part, out=response)
            best.append(response.max(axis=1) + self.biases[width])
        return np.maximum(np.hstack(best), 0)

    def _joint(self, width: int, offset: int) -> np.ndarray:
        cache = self.__dict__.setdefault("_pairs", {})
        if (width, offset) not in cache:
            table = self.tables[width]
            cache[width, offset] = (table[offset][:, None] + table[offset + 1][None]).reshape(65536, -1)
        return cache[width, offset]

    def log_probabilities(self, features: np.ndarray) -> np.ndarray:
        out = features @ self.weights + self.intercept
        out -= out.max(axis=1, keepdims=True)
        return out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        features, places = self.features(rows)
        wrong = np.exp(self.log_probabilities(features))
        wrong[np.arange(len(rows)), labels] -= 1
        wrong /= len(rows)
        back = (wrong @ self.weights.T) * (features > 0)
        tables, biases = [], []
        for k, width in enumerate(self.tables):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            slope = np.zeros_like(self.tables[width])
            for offset in range(width):
                seen = np.take_along_axis(rows, places[width] + offset, axis=1)
                np.add.at(slope[offset], (seen, np.arange(FILTERS)), own)
            tables.append(slope)
            biases.append(own.sum(axis=0))
        return [*tables, *biases, features.T @ wrong, wrong.sum(axis=0)]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Fit the network to windows (rows of bytes) with Adam."""
    random = np.random.default_rng(seed)
    network = ByteNetwork.fresh(languages, random)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 128):
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            own = order[at : at + 128]
            for value, slope, (mean, square) in zip(network.parameters(), network.gradients(windows[own], labels[own]), state, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return network


def training_windows(documents: DataFrame, text: str, lang: str, key: str, per_language: int, per_document: int, window: int) -> DataFrame:
    """``lang`` and ``window``: a few windows, evenly spaced, of about ``per_language`` documents of each language.

    Documents are chosen by a hash of their key and text, the same ones in every run.
    """
    counts = documents.groupBy(lang).agg(F.count("*").alias("_rows"))
    chance = F.pmod(F.xxhash64(key, text), F.lit(1 << 30)) / (1 << 30)
    chosen = documents.join(F.broadcast(counts), lang).where(chance * F.col("_rows") < per_language).select(lang, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            data, starts = utf8(batch.column(text))
            if not len(data):
                continue
            begin, length, row = cut_windows(data, starts, window)
            first = np.searchsorted(row, row)
            count = np.bincount(row, minlength=batch.num_rows)[row]
            every = -(-count // per_document)
            use = np.flatnonzero((np.arange(len(row)) - first) % every == 0)
            rows = window_bytes(data, begin[use], length[use], window)
            yield pa.RecordBatch.from_arrays([batch.column(lang).take(pa.array(row[use])), pa.array([r.tobytes() for r in rows], pa.binary())], names=[lang, "window"])

    return chosen.mapInArrow(cut, f"`{lang}` string, window binary")


def identify_language(
    documents: DataFrame,
    learn_from: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = DOCUMENTS_PER_LANGUAGE,
    per_document: int = WINDOWS_PER_DOCUMENT,
    window: int = WINDOW,
) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (its probability) of each document row.

    The network learns from the text and non-null ``lang`` of about
    ``per_language`` documents of each language that meet ``learn_from``, a
    bounded sample that the driver holds. It is then applied to every byte of
    every text. Null texts and texts without a letter are ``und`` with score 0,
    and so is everything if no language can be learned. Repeated rows each get
    their row.
    """
    known = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & (F.length(text) > 0))
    known = known if learn_from is None else known.where(learn_from)
    rows = training_windows(known.select(key, text, lang), text, lang, key, per_language, per_document, window).collect()
    rows.sort()
    languages = sorted({r[0] for r in rows})
    number = {name: k for k, name in enumerate(languages)}
    network = None
    if rows:
        samples = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(-1, window)
        network = train(samples, np.array([number[r[0]] for r in rows]), languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            data, starts = utf8(batch.column(text))
            spoken = pc.fill_null(pc.match_substring_regex(batch.column(text), r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if network and len(data):
                begin, length, row = cut_windows(data, starts, window)
                total = np.zeros((batch.num_rows, len(languages)))
                for at in range(0, len(row), BATCH_WINDOWS):
                    part = slice(at, at + BATCH_WINDOWS)
                    found = network.log_probabilities(network.pooled(window_bytes(data, begin[part], length[part], window)))
                    np.add.at(total, row[part], found * length[part, None])
                total /= np.maximum(np.diff(starts), 1)[:, None]
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                best = total.argmax(axis=1)
                score = np.where(spoken, 1 / chance.sum(axis=1), 0)
            names = [languages[k] if ok and network else UNKNOWN for k, ok in zip(best, spoken, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(names, pa.string()), pa.array(score)], names=[key, "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")
