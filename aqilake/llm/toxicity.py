"""Toxicity of documents by gradient-boosted trees over dense text features.

The features are rates of insults, profanity and threats, also where they are
disguised (id10t, i-d-i-o-t, id**t), how often a second person is addressed next to them,
capitals, punctuation and drawn-out letters. As no list of words covers every language, a
second lexicon of word beginnings is learned from the labels. The trees are fitted in
numpy on a bounded sample of the labelled documents. An isotonic curve over margins
from cross-fitting turns their sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aqilake.llm.textbytes import SubstringHashes, pieces, utf8
from aqilake.session import scratch_base

# Common words of English, German, French and Spanish; a plural with s counts too.
INSULTS = """
    idiot moron imbecile stupid dumb fool loser clown scum scumbag trash garbage filth filthy vermin pathetic worthless useless
    disgusting repulsive vile despicable coward liar creep freak pervert pig swine rat parasite maggot dimwit halfwit nitwit twit
    dunce cretin jerk dirtbag sleazebag lowlife degenerate subhuman braindead brainless ugly fatso hag witch
    dummkopf trottel vollidiot blödmann arschloch abschaum mistkerl versager schwein drecksau
    imbécile crétin débile connard connasse salaud ordure minable abruti
    idiota imbécil estúpido estúpida basura inútil payaso cabrón gilipollas pendejo asqueroso
""".split()
PROFANITY = """
    fuck fucking fucked fucker motherfucker shit shitty bullshit bitch bastard asshole dickhead crap damn piss wanker prick cunt whore slut
    scheisse scheiße verdammt merde putain mierda joder puta
""".split()
THREATS = """
    kill murder strangle slaughter exterminate hang burn destroy hate despise umbringen töten tuer matar odio hasse
""".split()
SECOND_PERSON = """
    you your yours yourself youre u ur du dich dir dein deine euch ihr tu toi te ton vous votre tú ti usted eres
""".split()
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

NEAR = 5  # words between an insult and the person addressed
PIECE_BYTES = 1 << 20
MOST_EXAMPLES = 20000
BEGINNINGS = range(4, 11)  # bytes of a word
LEAST_DOCUMENTS = 3  # toxic ones that share a beginning
LEAST_EVIDENCE = 15.0  # twice the log likelihood ratio
MOST_CANDIDATES = 100_000
THRESHOLD = 0.5
TREES, DEPTH, BINS, LEARNING_RATE, PENALTY = 60, 3, 64, 0.2, 1.0
FOLDS = 3

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LOWER_CASE = np.arange(256, dtype=np.uint8) + np.where(UPPER, 32, 0).astype(np.uint8)
PLAIN = LOWER_CASE.copy()
DISGUISE = np.zeros(256, bool)
for sign, letter in DISGUISES.items():
    PLAIN[ord(sign)], DISGUISE[ord(sign)] = ord(letter), True


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _word_hashes(words: list[str]) -> np.ndarray:
    texts = [w.encode() for w in words]
    ends = np.cumsum([len(t) for t in texts])
    return np.unique(SubstringHashes(np.frombuffer(b"".join(texts), np.uint8)).of(ends - [len(t) for t in texts], ends))


LEXICONS = [_word_hashes([*words, *(w + "s" for w in words)]) for words in (INSULTS, PROFANITY, THREATS)]
ALL_WORDS = np.unique(np.concatenate(LEXICONS))
ADDRESSED = _word_hashes(SECOND_PERSON)


def _place(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in a sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, hashes), max(len(table) - 1, 0))
    return at, table[at] == hashes if len(table) else np.zeros(len(hashes), bool)


class Words:
    """The words of a column of texts; null counts as empty."""

    def __init__(self, column: pa.Array) -> None:
        raw, starts = utf8(column)
        self.rows = len(starts) - 1
        self.data = np.full(len(raw) + self.rows, 10, np.uint8)  # a line end after each text
        own = np.ones(len(self.data), bool)
        own[starts[1:] + np.arange(self.rows)] = False
        self.data[own] = raw
        self.ends = starts[1:] + np.arange(1, self.rows + 1)
        self.letter = LETTER[self.data]
        self.begin, self.end = _runs(self.letter)
        self.hashes = SubstringHashes(LOWER_CASE[self.data])

    def row(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, at, "right")

    def by_row(self, at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.row(at), weights, minlength=self.rows)

    def beginnings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length the numbers of the words that have it, and the hashes of their beginnings."""
        for length in BEGINNINGS:
            long = np.flatnonzero(self.end - self.begin >= length)
            yield long, self.hashes.of(self.begin[long], self.begin[long] + length)


@dataclass(frozen=True)
class LearnedLexicon:
    """Sorted hashes of word beginnings and how much likelier each is in a toxic document, as log odds."""

    hashes: np.ndarray
    weights: np.ndarray

    def weigh(self, words: Words) -> np.ndarray:
        """The greatest weight of each word's beginnings, 0 if none is known."""
        out = np.zeros(len(words.begin))
        for numbers, hashes in words.beginnings():
            at, known = _place(hashes, self.hashes)
            out[numbers[known]] = np.maximum(out[numbers[known]], self.weights[at[known]])
        return out


def toxicity_features(column: pa.Array, learned: LearnedLexicon) -> np.ndarray:
    """One row of features per text; null counts as empty."""
    text = Words(column)
    data, letter, begin, end = text.data, text.letter, text.begin, text.end
    hashes = text.hashes.of(begin, end)
    found = [begin[_place(hashes, lexicon)[1]] for lexicon in LEXICONS]

    # Disguised words: signs for letters, letters set apart by one sign each, and letters masked by asterisks.
    from_sign, to_sign = _runs(letter | DISGUISE[data])
    signs = np.concatenate([[0], np.cumsum(DISGUISE[data])])
    mixed = signs[to_sign] > signs[from_sign]
    from_sign, to_sign = from_sign[mixed], to_sign[mixed]
    plain = np.concatenate([PLAIN[data[a:b]] for a, b in zip(from_sign, to_sign, strict=True)]) if len(from_sign) else data[:0]
    ends = np.cumsum(to_sign - from_sign)
    disguised = from_sign[_place(SubstringHashes(plain).of(ends - (to_sign - from_sign), ends), ALL_WORDS)[1]]
    single = begin[end - begin == 1]
    sign = np.where(np.diff(single, prepend=-9) == 2, data[single - 1], 10)  # between a letter and the one before
    change = np.flatnonzero(np.diff(sign, prepend=10, append=10))
    first, last = change[:-1], change[1:]
    first, last = first[sign[first] != 10] - 1, last[sign[first] != 10]
    apart = single[first[_place(SubstringHashes(LOWER_CASE[data[single]]).of(first, last), ALL_WORDS)[1]]]
    star_begin, star_end = _runs(data == 42)
    masked = star_begin[letter[np.maximum(star_begin - 1, 0)] & letter[np.minimum(star_end, len(data) - 1)]]

    weight = learned.weigh(text)
    suspect = np.flatnonzero(weight)
    abuse = np.unique(np.concatenate([np.searchsorted(begin, np.concatenate([found[0], found[1], disguised, apart])), suspect]))
    abuse = abuse[abuse < len(begin)]
    row_of_word = text.row(begin)
    persons = np.flatnonzero(_place(hashes, ADDRESSED)[1])
    first_word = np.searchsorted(row_of_word, row_of_word[abuse], "left")
    past_word = np.searchsorted(row_of_word, row_of_word[abuse], "right")
    near = np.searchsorted(persons, np.minimum(abuse + NEAR + 1, past_word)) > np.searchsorted(persons, np.maximum(abuse - NEAR, first_word))
    addressed = text.by_row(begin[abuse[near]])

    words = text.by_row(begin)
    capitals = np.concatenate([[0], np.cumsum(UPPER[data])])
    shouted = begin[(end - begin > 2) & (capitals[end] - capitals[begin] == end - begin)]
    drawn_out = np.flatnonzero(letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] < 128))
    exclaimed, asked = np.flatnonzero(data == 33), np.flatnonzero(data == 63)
    twice = exclaimed[1:][np.diff(exclaimed) == 1]
    rate = 1 / (words + 10)
    bad = [text.by_row(at) for at in (*found, disguised, apart, masked, begin[suspect])]
    evidence = text.by_row(begin[suspect], weight[suspect])
    return np.stack([
        *(np.log1p(n) for n in bad), *(n * rate for n in bad), np.log1p(sum(bad[:5])), evidence, evidence * rate, addressed,
        addressed * rate, text.by_row(np.flatnonzero(UPPER[data])) * rate, text.by_row(shouted) * rate,
        text.by_row(drawn_out) * rate, text.by_row(exclaimed) * rate, text.by_row(asked) * rate, text.by_row(twice) * rate, np.log1p(words),
    ], axis=1)


def count_beginnings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word beginnings and how many of the texts have each."""
    text = Words(column)
    rows, hashes = [], []
    for numbers, values in text.beginnings():
        rows.append(text.row(text.begin[numbers]))
        hashes.append(values)
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((rows, hashes))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return np.unique(hashes[new], return_counts=True)


def learn_lexicon(examples: DataFrame, text: str, label: str) -> LearnedLexicon:
    """Word beginnings that toxic examples share and others mostly lack."""

    def count(candidates: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text, PIECE_BYTES):
                hashes, n = count_beginnings(batch.column(0))
                if candidates is not None:
                    known = _place(hashes, candidates)[1]
                    hashes, n = hashes[known], n[known]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

        return run

    def counted(label_value: int, candidates: np.ndarray | None) -> DataFrame:
        chosen = examples.where(F.col(label) == label_value).select(text)
        return chosen.mapInArrow(count(candidates), "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))

    totals = {row[0]: row[1] for row in examples.groupBy(label).count().collect()}
    if len(totals) < 2:
        return LearnedLexicon(np.zeros(0, np.uint64), np.zeros(0))
    shared = counted(1, None).where(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("n"), "hash").limit(MOST_CANDIDATES).toArrow()
    hashes, toxic = shared["hash"].to_numpy().view(np.uint64), shared["n"].to_numpy().astype(float)
    order = np.argsort(hashes)
    hashes, toxic, clean = hashes[order], toxic[order], np.zeros(len(hashes))
    others = counted(0, hashes).toArrow()  # at most one row per candidate
    clean[_place(others["hash"].to_numpy().view(np.uint64), hashes)[0]] = others["n"].to_numpy()
    all_toxic, all_clean = totals[1], totals[0]
    expected = (toxic + clean) * all_toxic / (all_toxic + all_clean)
    evidence = 2 * (toxic * np.log(toxic / expected) + clean * np.log(np.maximum(clean, 1e-9) / (toxic + clean - expected)))
    weights = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    kept = (evidence >= LEAST_EVIDENCE) & (weights > 1)
    return LearnedLexicon(hashes[kept], weights[kept])


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: a feature and threshold per inner node, a value per leaf."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Boost on the log loss; splits lie at quantiles of the features."""
        cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
        # A rare feature has all its quantiles at its usual value, so that its other values get cuts of their own.
        cuts = [np.unique(np.concatenate([c, np.quantile(x[x > x.min()], [0, 0.25, 0.5, 0.75]) - 1e-9])) if x.max() > x.min() else c for c, x in zip(cuts, rows.T, strict=True)]
        binned = [np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T, strict=True)]  # up to a cut goes left
        width = max(len(c) for c in cuts) + 1
        share = labels.mean()
        start = float(np.log(share / (1 - share)))
        margin = np.full(len(rows), start)
        inner, outer = 2**DEPTH - 1, 2**DEPTH
        features, thresholds, leaves = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, outer))
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), int)
            for level in range(DEPTH):
                nodes = 2**level
                best = np.full(nodes, 1e-6)
                bins, choice = np.zeros(nodes, int), np.full(nodes, -1)
                for f, own in enumerate(binned):
                    cell = node * width + own
                    left = [np.cumsum(np.bincount(cell, x, nodes * width).reshape(nodes, width), axis=1) for x in (slope, curve)]
                    g, h = left[0][:, -1:], left[1][:, -1:]
                    gain = left[0] ** 2 / (left[1] + PENALTY) + (g - left[0]) ** 2 / (h - left[1] + PENALTY) - g**2 / (h + PENALTY)
                    gain = gain[:, : len(cuts[f])]
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(nodes), at] > best
                    best[better], bins[better], choice[better] = gain[np.arange(nodes), at][better], at[better], f
                right = np.zeros(len(rows), int)
                for k in np.flatnonzero(choice >= 0):
                    features[tree, nodes - 1 + k], thresholds[tree, nodes - 1 + k] = choice[k], cuts[choice[k]][bins[k]]
                    here = node == k
                    right[here] = binned[choice[k]][here] > bins[k]
                node = 2 * node + right
            leaves[tree] = LEARNING_RATE * np.bincount(node, slope, outer) / (np.bincount(node, curve, outer) + PENALTY)
            margin += leaves[tree][node]
        return cls(start, features, thresholds, leaves)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of label 1 before calibration."""
        out, at = np.full(len(rows), self.start), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, features[node]] > thresholds[node])
            out += leaves[node - (2**DEPTH - 1)]
        return out


def isotonic(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the labels, as margins and probabilities to interpolate between."""
    order = np.argsort(margins, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, first and last margin
    for margin, label in zip(margins[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([label, 1, margin, margin])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]):
            upper = blocks.pop()
            blocks[-1] = [blocks[-1][0] + upper[0], blocks[-1][1] + upper[1], blocks[-1][2], upper[3]]
    return np.array([x for b in blocks for x in b[2:]]), np.repeat([b[0] / b[1] for b in blocks], 2)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: LearnedLexicon
    trees: BoostedTrees | None
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, lexicon: LearnedLexicon, rows: np.ndarray, labels: np.ndarray) -> ToxicityModel:
        """Trees from all rows, and a curve from margins that each fold gets from trees fitted to the others.

        With fewer than ``FOLDS`` rows of a class, the score is the share of label 1, or 0.5 without rows.
        """
        if min((labels == 0).sum(), (labels == 1).sum()) < FOLDS:
            return cls(lexicon, None, (np.zeros(1), np.array([labels.mean() if len(labels) else 0.5])))
        fold, margins = np.zeros(len(rows), int), np.zeros(len(rows))
        for label in (0, 1):
            fold[labels == label] = np.arange((labels == label).sum()) % FOLDS
        for k in range(FOLDS):
            margins[fold == k] = BoostedTrees.fit(rows[fold != k], labels[fold != k]).margin(rows[fold == k])
        return cls(lexicon, BoostedTrees.fit(rows, labels), isotonic(margins, labels))

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        margins = self.trees.margin(toxicity_features(column, self.lexicon)) if self.trees else np.zeros(len(column))
        return np.interp(margins, *self.curve)


def train(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id", text: str = "text",
    label: str = "toxic", most_examples: int = MOST_EXAMPLES,
) -> ToxicityModel:
    """Fit the model to at most ``most_examples`` labelled keys, chosen by a hash of the key.

    Null labels and keys teach nothing. A repeated key teaches the trees once.
    """
    scratch_base(documents.sparkSession)
    known = labels.select(key, F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    known = known if learn_from is None else known.where(learn_from)
    chosen = known.groupBy(key).agg(F.max("_label").alias("_label")).orderBy(F.xxhash64(key), key).limit(most_examples)
    examples = documents.select(key, text).join(F.broadcast(chosen), key).select(text, "_label", key).checkpoint()  # at most most_examples keys
    lexicon = learn_lexicon(examples, text, "_label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            rows = toxicity_features(batch.column(text), lexicon)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("_label"), lists], names=[key, "label", "features"])

    kind = documents.schema[key].dataType.simpleString()
    measured = examples.mapInArrow(measure, f"`{key}` {kind}, label int, features array<double>")
    rows = measured.groupBy(key).agg(F.max(F.struct("label", "features")).alias("x")).orderBy(F.xxhash64(key), key).select("x.*").toArrow()
    if not len(rows):
        return ToxicityModel.fit(lexicon, np.zeros((0, 1)), np.zeros(0))
    features = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return ToxicityModel.fit(lexicon, features, rows["label"].to_numpy().astype(float))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 is likelier) of each document row.

    ``learn_from`` is a condition on ``key`` for the labelled rows to learn from. Null texts
    count as empty and get a score. Repeated rows each get a row.
    """
    model = train(documents, labels, learn_from, key, text, **options)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(model.score(batch.column(text)))], names=[key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(score, f"`{key}` {kind}, score double")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", **options) -> DataFrame:
    """The documents that score below ``threshold``; columns stay as they are."""
    toxic = score_toxicity(documents, labels, key=key, **options).where(F.col("score") >= threshold).select(key).distinct()
    return documents.join(toxic, key, "left_anti").select(documents.columns)
