"""Personal data in texts: strict patterns, and wider candidates judged by boosted trees.

Strict patterns with validity checks find e-mail addresses, IP addresses, card
and telephone numbers. Wider patterns propose further spans, such as an address
written with "at" and "dot". Every digit group proposes all card and telephone
numbers of a fitting length that begin with it. Gradient-boosted trees score these
by format and context, and a threshold per kind, set on held-out examples for high
precision, selects those to add. Of spans that overlap, the best one stays.
The time grows in proportion to a text's length, also where it is full of numbers.

Nobody has marked personal data in the corpus, so the trees learn from examples
that are made up: invented values, and harmless numbers and words of similar
form, put between passages of real documents. All steps are column expressions;
the trees become one too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from aqilake.session import scratch_base

KINDS = ("email", "ip", "card", "phone")

#: Possessive repeats and the look-behind keep the time linear in runs of any length; they don't change what matches.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"(?:\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20at\x20)", r"(?:\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\x20dot\x20|\.)"
WIDE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\x20\.\x20)[0-9]{1,3}){3}(?![0-9])",
}
#: The place before each digit group, and the 7 to 20 digits from there on, whatever stands between the groups.
NUMBERS = r"(?<![0-9])(?=([0-9](?:[\x20()._/-]{0,3}[0-9]){6,19}+))"
#: Least and most digits, and the form, of the candidates that begin there.
PARTS = {
    "card": (13, 19, r"^[0-9]+([\x20._/-]{1,2}[0-9]+)*$"),
    "phone": (7, 15, r"^[(+]?[0-9]+([\x20()./-]{1,3}[0-9]+)*$"),
}
#: Words that often stand before a value of the kind.
CUES = {
    "email": r"(?i)(mail|contact|write|reach)",
    "ip": r"(?i)(\bip\b|host|server|address|client)",
    "card": r"(?i)(card|visa|credit|debit|pay)",
    "phone": r"(?i)(phone|call|tel|mobile|fax|dial)",
}
HARMLESS_CUES = r"(?i)(order|invoice|version|page|isbn|serial|part|ref|met|arrived)"
CONTEXT = 24
#: Long arrays are worked on in blocks of this many entries, as every step of an aggregation copies its state.
ARRAY_BLOCK = 64
#: Made-up examples: this many documents lend their words, and each gives one example of every template.
EXAMPLE_DOCUMENTS = 400
LEAST_PRECISION = 0.95
TREES, DEPTH = 12, 3

#: kind, whether it is personal, words before it, and the value; # is any digit, ~ a letter.
#: A last % is the digit that makes the number pass the Luhn check, a last ! one that makes it fail.
#: An & at the end says that another number follows, as in a table.
TEMPLATES = (
    ("email", 1, "mail me: ", "~~~~~.~~~~ at ~~~~~~ dot com"),
    ("email", 1, "", "~~~~~##(at)~~~~~~~.org"),
    ("email", 1, "contact ", "~~~~ [at] ~~~~~~ [dot] net"),
    ("email", 0, "we met ", "~~~~ at ~~~~~.~~~~~"),
    ("email", 0, "", "~~~~~~ at ~~~~.~~"),
    ("email", 0, "they arrived ", "~~~ at ~~~~~~~.~~~~~~"),
    ("ip", 1, "server ", "1##[.]##[.]1##[.]##"),
    ("ip", 1, "", "##(.)1##(.)##(.)1##"),
    ("ip", 0, "version ", "# . # . ## . #"),
    ("ip", 0, "", "9## . 8## . 7## . 9##"),
    ("card", 1, "card ", "4###.####.####.###%"),
    ("card", 1, "", "5###/####/####/###%"),
    ("card", 1, "paid by visa ", "4###_####_####_###%"),
    ("card", 1, "", "###############%"),
    ("card", 1, "", "#### #### #### ###%"),
    ("card", 1, "2024 ", "####-####-####-###%"),
    ("card", 1, "", "3#############%"),
    ("card", 1, "card ", "3### ###### ####%"),
    ("card", 0, "", "###############!"),
    ("card", 0, "", "#### #### #### ###!"),
    ("card", 0, "card ", "####-####-####-###!"),
    ("card", 0, "", "3#############!"),
    ("card", 0, "order ", "####-####-####-##"),
    ("card", 0, "isbn ", "####.######.####.#"),
    ("card", 0, "", "2026.####.####.##"),
    ("phone", 1, "call ", "(###) ###-####"),
    ("phone", 1, "tel ", "###-###-####"),
    ("phone", 1, "", "0044 ### ### ####"),
    ("phone", 1, "", "+# (###) ###-####"),
    ("phone", 1, "", "0## #### ####"),
    ("phone", 1, "", "0#### ######"),
    ("phone", 1, "tel ", "0###/#######"),
    ("phone", 1, "", "0# ## ## ## ##"),
    ("phone", 1, "call ", "(0##) ### ####"),
    ("phone", 0, "", "0## ####"),
    ("phone", 0, "", "#### ####"),
    ("phone", 0, "", "20##-0#-##"),
    ("phone", 0, "", "0#.0#.20##"),
    ("phone", 0, "4111 ", "#### #### ####"),
    ("phone", 0, "", "##########"),
    ("phone", 0, "part ", "###/###.####"),
    ("phone", 0, "ref ", "###. ###.####"),
    ("phone", 0, "invoice ", "### ### ####"),
    ("card", 1, "", "#### #### #### ###%&"),
    ("card", 1, "4111 ", "###############%&"),
    ("card", 1, "4111 ", "###############%"),
    ("card", 1, "1881 ", "#### #### #### ###%"),
    ("card", 0, "12 ", "## ## ## ## ## ## ## #%&"),
    ("card", 0, "", "### ### ### ### ##%&"),
    ("card", 0, "7 ", "# ## # ### ## # ## ##%&"),
    ("phone", 1, "call ", "###-###-####&"),
    ("phone", 1, "tel ", "0## #### ####&"),
    ("phone", 0, "", "## ## ## ## ##&"),
    ("phone", 0, "31 ", "## ## ## ##"),
    ("phone", 0, "12 ", "0# ## ## ## ##&"),
    ("phone", 0, "170 ", "### ### ###&"),
    ("phone", 0, "2500 ", "#### #### ####&"),
    ("phone", 0, "8 ", "# ## ### # ##&"),
    ("phone", 0, "3 ", "# # # # # # #&"),
)


SPAN = "struct<start: int, end: int, value: string, before: string, more: boolean>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it's used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(items: Column) -> Column:
    """The entries in arrays of ``ARRAY_BLOCK`` each; the last one may be shorter."""
    count = lambda a: F.floor(F.greatest(F.size(a) - 1, F.lit(0)) / ARRAY_BLOCK).cast("int")
    return let(items, lambda a: F.transform(F.sequence(F.lit(0), count(a)), lambda k: F.slice(a, k * ARRAY_BLOCK + 1, F.lit(ARRAY_BLOCK))))


def running(values: Column, add: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """Running sums or maxima of whole numbers from 0 up, by blocks, blocks of blocks and so on."""
    last = lambda a: F.coalesce(F.get(a, F.size(a) - 1), F.lit(0))
    if levels == 0:
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(add(last(done), x))))
    parts = F.transform(blocks(values), lambda block: running(block, add, 0))
    earlier = lambda ends, k: F.coalesce(F.get(ends, k - 1), F.lit(0))
    shifted = lambda p, ends: F.transform(p, lambda part, k: F.transform(part, lambda x: add(earlier(ends, k), x)))
    return F.flatten(let(parts, lambda p: let(running(F.transform(p, last), add, levels - 1), lambda ends: shifted(p, ends))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: start and end in characters, value, and the text before it."""
    return _placed(text, pattern, group=0)


def number_starts(text: Column) -> Column:
    """Every digit group with the digits that follow it, as a span each; these overlap."""
    return _placed(text, NUMBERS, group=1)


def _placed(text: Column, pattern: str, group: int) -> Column:
    """Positions follow from the lengths of the matches and of what lies between them. A match of group 1 has no length of its own."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # A split leaves out an empty first part, so the text gets a character more there.
    between = F.split(F.concat(F.lit("\n"), text), pattern, -1)
    own = (lambda value: F.lit(0)) if group else F.length
    zipped = F.zip_with(
        found, between,
        lambda value, before: F.struct(
            value.alias("value"), F.right(before, F.lit(CONTEXT)).alias("before"), (F.length(before) + F.coalesce(own(value), F.lit(0))).alias("length")
        ),
    )  # has one more entry, the rest of the text

    def spans(parts: Column, ends: Column) -> Column:
        # Numbers lie close together, so the text before one may take in several parts.
        def span(part: Column, at: Column) -> Column:
            end = F.get(ends, at) - 1
            first = F.greatest(at - CONTEXT // 2, F.lit(0))
            before = F.array_join(F.transform(F.slice(parts, first + 1, at - first + 1), lambda x: x["before"]), "") if group else part["before"]
            return F.struct(
                (end - own(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value"),
                F.right(before, F.lit(CONTEXT)).alias("before"), F.lit(False).alias("more"),
            )

        return F.transform(F.slice(parts, 1, F.size(parts) - 1), span)

    ends = lambda parts: running(F.transform(parts, lambda x: x["length"]), Column.__add__)
    placed = let(zipped, lambda parts: let(ends(parts), lambda at: spans(parts, at)))
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def number_parts(kind: str, starts: Column) -> Column:
    """All spans of a fitting length from each start to the end of a digit group; they overlap. Cards must pass the Luhn check."""
    least, most, form = PARTS[kind]

    def parts(run: Column) -> Column:
        groups = F.regexp_extract_all(run["value"], F.lit("[^0-9]*+[0-9]++"), F.lit(0))
        # A number keeps its plus sign, an area code its opening bracket.
        sign = F.regexp_extract(run["before"], "[(+]$", 0) if kind == "phone" else F.lit("")
        before = F.left(run["before"], F.length(run["before"]) - F.length(sign))

        def part(_: Column, at: Column) -> Column:
            value = F.array_join(F.slice(groups, 1, at + 1), "")
            begin = run["start"] - F.length(sign)
            return F.struct(
                begin.alias("start"), (run["start"] + F.length(value)).alias("end"), F.concat(sign, value).alias("value"),
                before.alias("before"), (F.length(value) < F.length(run["value"])).alias("more"),
            )

        return F.filter(F.transform(groups, part), fits)

    def fits(x: Column) -> Column:
        good = F.length(digits(x["value"])).between(least, most) & x["value"].rlike(form)
        return good & F.call_function("luhn_check", digits(x["value"])) if kind == "card" else good

    return F.flatten(F.transform(starts, parts))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, span: Column) -> Column:
    """Whether a match of the strict pattern is a possible value."""
    value = span["value"]
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*([1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def features(kind: str, span: Column) -> list[Column]:
    """Numbers that describe a candidate's format and the words before it."""
    value, before = span["value"], span["before"]
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    groups = F.split(value, "[^A-Za-z0-9]+")
    return [
        F.lit(float(KINDS.index(kind))),
        F.length(value).cast("double"),
        count("[0-9]").cast("double"),
        count("[A-Za-z]").cast("double"),
        count(r"\x20").cast("double"),
        count(r"[()\[\]]").cast("double"),
        count(r"[./_]").cast("double"),
        count("-").cast("double"),
        F.length(F.element_at(groups, -1)).cast("double"),
        F.length(F.element_at(groups, 1)).cast("double"),
        F.call_function("luhn_check", digits(value)).cast("double"),
        value.rlike(r"(com|net|org|edu|gov|io|de|fr|es|uk)$").cast("double"),
        before.rlike(CUES[kind]).cast("double"),
        before.rlike(HARMLESS_CUES).cast("double"),
        before.rlike(r"[A-Za-z0-9]$").cast("double"),
        before.rlike(r"[0-9][\x20()._/-]{0,3}$").cast("double"),
        span["more"].cast("double"),
        (F.lit(kind == "phone") & value.rlike(r"^\(?0")).cast("double"),
        F.size(groups).cast("double"),
    ]


def made_up_examples(documents: DataFrame, key: str, text: str, count: int) -> DataFrame:
    """``kind``, ``label``, ``span`` and ``seed`` of invented values between words of real documents."""
    chance = F.pmod(F.xxhash64(key, text), F.lit(1 << 30)) / (1 << 30)
    total = documents.agg(F.count("*").alias("_rows"))
    lent = documents.join(F.broadcast(total)).where(chance * F.col("_rows") < count)  # one row of totals
    words = lent.select(F.xxhash64(key, text).alias("seed"), F.split(F.substring(text, 1, 4000), r"\s+").alias("words"))
    templates = F.array(
        *(F.struct(F.lit(k).alias("kind"), F.lit(y).alias("label"), F.lit(cue).alias("cue"), F.lit(form).alias("form"), F.lit(n).alias("n"))
          for n, (k, y, cue, form) in enumerate(TEMPLATES))
    )
    each = words.select("seed", "words", F.explode(templates).alias("t"))
    noise = lambda at: F.pmod(F.xxhash64("seed", "t.n", at), F.lit(26)).cast("int")
    letters = F.transform(
        F.split("t.form", ""),
        lambda c, at: F.when(c == "#", (noise(at) % 10).cast("string")).when(c == "~", F.char(noise(at) + 97)).otherwise(c),
    )
    near = F.array_join(F.slice("words", 1 + F.pmod(F.xxhash64("seed", "t.n"), F.greatest(F.size("words") - 3, F.lit(1))).cast("int"), 3), " ")
    made = each.select("seed", "t.kind", "t.label", F.concat(near, F.lit(" "), F.col("t.cue")).alias("before"), F.array_join(letters, "").alias("value"))
    made = made.withColumn("more", F.col("value").endswith("&")).withColumn("value", F.regexp_replace("value", "&$", ""))
    last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda x: F.call_function("luhn_check", F.concat(digits(F.col("value")), x.cast("string"))))[0]
    checked = F.when(F.col("value").endswith("%"), last).when(F.col("value").endswith("!"), (last + 1) % 10)
    made = made.withColumn("value", F.when(checked.isNull(), F.col("value")).otherwise(F.concat(F.regexp_replace("value", "[%!]$", ""), checked.cast("string"))))
    return made.select("seed", "kind", "label", F.struct("value", F.right("before", F.lit(CONTEXT)).alias("before"), "more").alias("span"))


def _tree_expression(node, inputs: Sequence[Column]) -> Column:
    """A regression tree as nested conditions."""
    if "Leaf" in node.getClass().getSimpleName():
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree_expression(node.leftChild(), inputs), _tree_expression(node.rightChild(), inputs)
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


Judge = Callable[[str, Sequence[Column]], Column]


def train_judge(documents: DataFrame, key: str, text: str, example_documents: int = EXAMPLE_DOCUMENTS) -> Judge | None:
    """Fit the boosted trees; return the score by (kind, features), null below the threshold, or None if no document lends its words.

    A third of the examples is held out. Each kind's threshold is the lowest
    score above which that third has a precision of ``LEAST_PRECISION``.
    """
    examples = made_up_examples(documents, key, text, example_documents)
    names = [f"f{k}" for k in range(len(features(KINDS[0], F.col("span"))))]
    by_kind = [examples.where(F.col("kind") == k).select("seed", "kind", F.col("label").cast("double"), *(f.alias(n) for f, n in zip(features(k, F.col("span")), names, strict=True))) for k in KINDS]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(reduce(DataFrame.unionAll, by_kind)).select("seed", "kind", "label", "features")
    rows = rows.coalesce(2).checkpoint()
    held_out = F.pmod(F.col("seed"), F.lit(3)) == 0
    if rows.where(~held_out).select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, stepSize=0.3).fit(rows.where(~held_out))
    trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

    # Counts in hundredths of the score: a bounded table, whatever the number of examples.
    step = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    counts = model.transform(rows.where(held_out)).groupBy("kind", step.alias("step")).agg(F.sum("label"), F.count("*")).collect()
    thresholds = {}
    for kind in KINDS:
        good = total = 0.0
        for _, at, yes, every in sorted((r for r in counts if r[0] == kind), key=lambda r: -r[1]):
            good, total = good + yes, total + every
            if good / total >= LEAST_PRECISION:
                thresholds[kind] = at / 100

    def judge(kind: str, inputs: Sequence[Column]) -> Column:
        if kind not in thresholds:
            return F.lit(None).cast("double")
        margin = reduce(Column.__add__, (F.lit(float(weight)) * _tree_expression(root, inputs) for weight, root in trees))
        score = 1 / (1 + F.exp(-2 * margin))
        return let(score, lambda x: F.when(x >= thresholds[kind], x))

    return judge


def find_personal_data(
    documents: DataFrame, key: str = "doc_id", text: str = "text", example_documents: int = EXAMPLE_DOCUMENTS
) -> DataFrame:
    """``key``, ``base`` and ``added``: spans (kind, start, end in characters) of each document row.

    ``base`` holds what the strict patterns find, ``added`` what the boosted
    trees select among wider candidates that overlap none of those, nor each
    other. Both are sorted by kind in the order of ``KINDS``, then start. Null texts count as
    empty and have no spans. Repeated rows each get their row.
    """
    scratch_base(documents.sparkSession)
    judge = train_judge(documents.where(F.length(text) > 0).select(key, text), key, text, example_documents)
    content = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = content.select(
        key,
        *(matches(F.col("_text"), STRICT[kind]).alias(f"_{kind}") for kind in KINDS),
        *(matches(F.col("_text"), pattern).alias(f"_wide_{kind}") for kind, pattern in WIDE.items() if judge),
        *([number_starts(F.col("_text")).alias("_numbers")] if judge else []),
    )
    strict = found.withColumns({f"_{kind}": _chosen(kind, f"_{kind}", valid) for kind in KINDS})
    base = F.concat(*(F.col(f"_{kind}") for kind in KINDS)).alias("base")
    if judge is None:
        return strict.select(key, base, F.slice(base, 1, 0).alias("added"))

    def scored(kind: str) -> Column:
        spans = F.col(f"_wide_{kind}") if kind in WIDE else number_parts(kind, F.col("_numbers"))
        known = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.array(*features(kind, x)).alias("features")))
        count = len(features(kind, F.col("_")))

        def rated(x: Column) -> Column:
            return F.struct(x["start"].alias("start"), x["end"].alias("end"), judge(kind, [x["features"][k] for k in range(count)]).alias("score"), F.lit(kind).alias("kind"))

        return F.filter(F.transform(known, rated), lambda x: x["score"].isNotNull())

    likely = strict.select(key, base, *(f"_{kind}" for kind in KINDS), F.concat(*(scored(kind) for kind in KINDS)).alias("_likely"))
    free = F.filter("_likely", lambda x: ~reduce(Column.__or__, (_meets(F.col(f"_{kind}"), x) for kind in KINDS)))
    best = likely.select(key, "base", _best(F.sort_array(free)).alias("_best"))
    return best.select(key, "base", F.concat(*(F.sort_array(_of_kind("_best", kind)) for kind in KINDS)).alias("added"))


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _meets(spans: Column, x: Column) -> Column:
    """Whether ``x`` overlaps one of the spans, which are sorted and don't overlap each other: a binary search for the last that starts before its end."""
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(30, -1, -1))), lambda step: step <= F.size(spans))
    last = F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= F.size(spans)) & (F.get(spans, at + step - 1)["start"] < x["end"]), at + step).otherwise(at),
    )
    return (F.size(spans) > 0) & F.coalesce(F.get(spans, last - 1)["end"] > x["start"], F.lit(False))


def _best(spans: Column) -> Column:
    """Kind, start and end of the spans, sorted by start, that overlap no better one; of about equal scores the longer span is better.

    Spans are compared within blocks of ``ARRAY_BLOCK``. Of two that overlap across the end of a block, the first stays.
    """
    rank = lambda x: F.struct(F.round(x["score"], 1).alias("about"), (x["end"] - x["start"]).alias("length"), x["score"].alias("score"), x.alias("span"))
    place = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))
    add = lambda done, x: F.when(F.exists(done, lambda y: _overlap(x, y)), done).otherwise(F.concat(done, F.array(place(x))))
    ranked = lambda block: F.transform(F.sort_array(F.transform(block, rank), asc=False), lambda x: x["span"])
    choose = lambda block: F.aggregate(ranked(block), F.array().cast("array<struct<start: int, end: int, kind: string>>"), add)
    chosen = F.sort_array(F.flatten(F.transform(blocks(spans), choose)))

    def apart(all_spans: Column, reach: Column) -> Column:
        free = F.filter(all_spans, lambda x, at: x["start"] >= F.coalesce(F.get(reach, at - 1), F.lit(0)))
        return F.transform(free, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    return let(chosen, lambda c: let(running(F.transform(c, lambda x: x["end"]), F.greatest), lambda reach: apart(c, reach)))


def _chosen(kind: str, spans: str, condition: Callable[[str, Column], Column]) -> Column:
    """Kind, start and end of the spans that meet the condition."""
    kept = F.filter(spans, lambda x: condition(kind, x))
    return F.transform(kept, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _of_kind(spans: str | Column, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts by kind, a digest of the strict spans, and all spans as text."""
    ordered = F.concat(*(F.sort_array(_of_kind(F.concat("base", "added"), kind)) for kind in KINDS))
    return found.select(
        key, *(F.size(_of_kind("base", kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(ordered).alias("spans"),
    )


def redact(found: DataFrame, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``text`` with every span replaced by its kind in brackets."""
    spans = F.sort_array(F.transform(F.concat("base", "added"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    content = F.coalesce(F.col(text), F.lit(""))
    add = lambda done, x: F.struct(
        F.greatest(done["at"], x["end"]).alias("at"),
        F.when(x["start"] < done["at"], done["out"]).otherwise(
            F.concat(done["out"], F.substring(content, done["at"] + 1, x["start"] - done["at"]), F.lit("["), x["kind"], F.lit("]"))
        ).alias("out"),
    )
    done = F.aggregate("_spans", start, add, lambda done: F.concat(done["out"], F.substring(content, done["at"] + 1, F.length(content))))
    return documents.select(key, text).join(found.select(key, spans.alias("_spans")), key).select(key, done.alias(text))
