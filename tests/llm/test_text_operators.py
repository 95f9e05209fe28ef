"""The text operators on small rows: odd input, brute-force versions and round trips. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from aqilake.llm import (
    decontamination, language_id, line_dedup, line_frequency, packing, pii, quality, simhash, substring_dedup, warc,
)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_words bigint, start string"


def _sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnoprstuvwy") for _ in range(pick.randint(2, 9))) for _ in range(words))


PASSAGE = _sentence(1, 60)
TEXTS = [
    None, "", " \n ", "é", PASSAGE, PASSAGE + ".", _sentence(2, 80), _sentence(3, 30) + "\n" + PASSAGE + "\n" + _sentence(4, 30),
    "again " * 3000, _sentence(5, 8000), "call +1 (555) 010-7788 or ann@mail.example.org, 10.0.0.7 and 300.1.1.1 ü 4111 1111 1111 1111",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "xx" if k % 2 else "yy", None if k == 3 else "host", 7, "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], DOCUMENTS)


def _operators(spark, documents):
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").distinct()
    benchmark = spark.createDataFrame([(1, " ".join(PASSAGE.split()[5:30])), (2, None), (None, "é")], "item_id bigint, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return {
        "line_frequency": line_frequency.line_frequency_rules(documents),
        "substring_dedup": substring_dedup.remove_repeated_strings(documents),
        "line_dedup": line_dedup.line_report(documents),
        "language_id": language_id.identify_language(documents),
        "simhash": simhash.near_duplicates(documents),
        "quality": quality.score_quality(documents, labels),
        "pii": pii.find_personal_data(documents, example_documents=50),
        "decontamination": decontamination.find_contamination(documents, benchmark),
        "packing": packing.pack_documents(documents, tokenizer).select("doc_id").distinct(),
    }


def test_every_document_row_has_a_result(spark, documents):
    for name, result in _operators(spark, documents).items():
        assert result.count() == len(TEXTS) + (name != "packing"), name


def test_empty_tables_give_no_rows(spark, documents):
    for name, result in _operators(spark, documents.limit(0)).items():
        assert result.count() == 0, name


def test_repeated_strings_match_brute_force(documents):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    count: dict[bytes, int] = {}
    for _, data in rows:
        for at in range(len(data) - 199):
            count[data[at : at + 200]] = count.get(data[at : at + 200], 0) + 1
    expected = []
    for key, data in rows:
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 199):
            if count[data[at : at + 200]] > 1:
                gone[at : at + 200] = True
        expected.append((key, int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    found = substring_dedup.remove_repeated_strings(documents).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)


def test_suffix_sort_orders_like_the_bytes():
    data = np.frombuffer(b"abracadabra" * 40 + _sentence(9, 50).encode(), np.uint8)
    at = np.arange(len(data) - 60)
    order, _ = substring_dedup.Suffixes(data, 60).sort(at, np.zeros(len(at), np.int64))
    text = data.tobytes()
    assert [text[k : k + 60] for k in order] == sorted(text[k : k + 60] for k in at)


def test_near_lines_keep_the_first(spark):
    line = _sentence(11, 30)
    rows = [(2, "Title\n" + line), (1, line.replace(line[:3], "qqq", 1)), (3, line.upper()), (4, _sentence(12, 30))]
    found = {r.doc_id: r.removed for r in line_dedup.line_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: [], 2: [1], 3: [0], 4: []}


def test_equal_lines_of_any_length_stay_once(spark):
    rows = [(1, "Go.\nAll rights reserved.\n\n" + _sentence(13, 30)), (2, _sentence(14, 30) + "\ngo.\n \n\nAll rights reserved.\nOh.")]
    found = {r.doc_id: r.removed for r in line_dedup.line_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: [], 2: [1, 4]}


def test_lines_with_one_changed_word_are_linked(spark):
    rows = []
    for length in range(50, 121, 5):
        word = "zebra" if length >= 90 else "z"  # in shorter lines a changed word of five letters is over a fifth of the shingles
        line = _sentence(100 + length, 40)[: length - 20 - len(word)] + " " + word + " " + _sentence(200 + length, 10)[:18]
        rows += [(length, line), (1000 + length, line.replace(word, "QUICK"[: len(word)]))]
    found = {r.doc_id: r.removed for r in line_dedup.line_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {key: [0] if key > 1000 else [] for key, _ in rows}


def test_components_join_over_steps(spark):
    base = 0x0F0F_1234_5678_9ABC
    chain = [base, base ^ 0b1111, base ^ 0b1111_1111, base ^ (0b11111 << 40)]
    frame = spark.createDataFrame([(x,) for x in chain], "fingerprint bigint")
    linked = {x for r in simhash.link_fingerprints(frame).collect() for x in r}
    assert linked == set(chain[:3])


def test_contaminated_words_match_a_search(spark, documents):
    item = " ".join(PASSAGE.split()[5:30])
    found = decontamination.find_contamination(documents, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    hits = {r.doc_id: r.n_hit for r in decontamination.contamination_digest(found).collect()}
    assert hits == {k: 25 if text and item in text else 0 for k, text in enumerate(TEXTS)}


def test_packing_covers_every_token_once():
    lengths = np.array([1, 5000, 30, 2048, 700, 700, 700, 1])
    pieces = packing.plan_sequences(lengths, 2048, last=True)
    for document, length in enumerate(lengths):
        own = sorted((start, n) for d, start, n, _, _ in pieces if d == document)
        assert own[0][0] == 0 and sum(n for _, n in own) == length
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    sizes: dict[int, int] = {}
    for _, _, n, sequence, _ in pieces:
        sizes[sequence] = sizes.get(sequence, 0) + n
    assert all(n & (n - 1) == 0 for n in sizes.values())


def test_archives_give_back_the_pages(spark):
    big = "<p>" + "ü" * 800
    pages = spark.createDataFrame([(1, "http://a", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", None), (5, "http://e", "small")], "page_id bigint, url string, html string")
    archives = warc.archive_pages(pages).checkpoint()
    found = {r.page: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.resolve_revisits(warc.read_archives(archives)).collect()}
    digest = hashlib.sha1(big.encode()).hexdigest()
    assert found["1"] == ("revisit", "2", 1603, digest) and found["2"] == ("response", None, 1603, digest)
    assert found["3"][:3] == ("response", None, 5) and found["4"][2] == 0


def test_strict_personal_data(documents):
    spans = {r.doc_id: [(x.kind, x.start, x.end) for x in r.base] for r in pii.find_personal_data(documents, example_documents=50).collect()}
    text = TEXTS[10]
    expected = {"email": "ann@mail.example.org", "ip": "10.0.0.7", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-7788"}
    assert spans[10] == [(k, text.index(v), text.index(v) + len(v)) for k, v in expected.items()]


def test_overlapping_numbers_are_told_apart(spark):
    # Made-up numbers; the cards only pass the Luhn check.
    wanted = {
        1: ["4111111111111111", "5500005555555559"], 2: ["4111 1111 1111 1111"], 3: ["378282246310005"], 4: ["030 1234 5678"], 5: [],
        6: ["10.137.223.9", "+1 (826) 555-0181"],
    }
    texts = {1: "paid 4111111111111111 5500005555555559 then", 2: "in 2024 4111 1111 1111 1111 was", 3: "with 378282246310005 today", 4: "please call 030 1234 5678 soon", 5: "on 2024-05-12 there were 4111111111111112 or 0300233469491448 of them", 6: "at +1 (826) 555-0181 10.137.223.9 now"}
    rows = [*texts.items(), *((k, _sentence(k, 60)) for k in range(100, 300))]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id < 100").collect()
    assert {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.base + r.added] for r in found} == wanted


def test_models_do_well_on_held_out_documents(spark, sf001):
    from aqilake.llm import queries

    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    held_out = queries.predicted_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.quality == r.predicted for r in held_out]) > 0.95


def test_repeated_runs_of_words(spark):
    run = _sentence(20, 8)
    text = f"{run} one {run} two three {_sentence(21, 12)}"
    row = line_frequency.line_frequency_rules(spark.createDataFrame([(1, text, "h")], "doc_id bigint, text string, source string")).first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (len(re.findall(r"\S+", text)), 16, True)


def test_common_lines_of_small_and_large_hosts(spark):
    copied = _sentence(30, 30)
    rows = [(k, f"Home | About\n{_sentence(300 + k, 25)}\n\n" + ("rare" if k < 6 else "end"), "small") for k in range(8)]
    rows += [(k, ("home | about \n" if k < 107 else "") + _sentence(300 + k, 25), "large") for k in range(100, 400)]
    rows += [(k, copied, "small") for k in range(500, 510)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    left = {r.doc_id: r.text for r in line_frequency.drop_common_lines(documents).collect()}
    assert left == {k: "\n".join(x for x in text.split("\n") if x.strip().lower() != "home | about") for k, text, _ in rows}
    found = {r.doc_id: (r.common_chars, r.kept) for r in line_frequency.line_frequency_rules(documents).collect()}
    assert found == {k: (12 if "| " in text else 0, True) for k, text, _ in rows}


def test_line_positions_in_a_slice_of_a_column():
    texts = ["A first LINE\nshort\n\nthe second long line", None, "", "Ünë längére Zeile\nend\n", "one more line here"]
    column = pa.array(texts * 3).slice(4, 9)
    lines = line_dedup.Lines(column, 8)
    expected = [
        (row, number, line) for row, text in enumerate(column.to_pylist())
        for number, line in enumerate((text or "").split("\n")) if len(line) >= 8
    ]
    found = [lines.data[a:b].tobytes().decode() for a, b in zip(lines.begin, lines.end, strict=True)]
    ascii_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    assert list(zip(lines.row, lines.number, found, strict=True)) == [(r, n, x.translate(ascii_lower)) for r, n, x in expected]


def _strict_spans(text: str) -> list[tuple[str, int, int]]:
    """The strict kinds by plain regular expressions, one after the other."""
    def luhn(value: str) -> bool:
        digits = [int(c) for c in reversed(value)]
        return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10

    number = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(number(v)) <= 19 and luhn(number(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(number(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (form, good) in rules.items() for m in re.finditer(form, text) if good(m[0])]


def test_personal_data_in_random_text(spark):
    # Made-up strings of the characters that the patterns look for.
    pick = random.Random(11)
    parts = ["a@b.co", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111111111111111", "4111 1111-1111 1111", "+1 (555) 010-7788", "+", "@", ".", " ", "-", "é", "😀", "7", "x", "\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(300)] + [" ".join(parts * 200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = pii.find_personal_data(rows, example_documents=50).collect()
    for row in found:
        assert [(x.kind, x.start, x.end) for x in row.base] == _strict_spans(texts[row.doc_id]), texts[row.doc_id]
        spans = sorted((x.start, x.end) for x in row.added)
        assert all(end <= start for (_, end), (start, _) in zip(spans, spans[1:]))
        assert not any(x.start < y.end and y.start < x.end for x in row.added for y in row.base)


def test_long_tables_of_numbers_are_no_personal_data(spark):
    # With work that grew faster than the text, this would not end.
    pick = random.Random(12)
    words = [(k, _sentence(k, 60)) for k in range(2, 60)]
    text = " ".join(f"{pick.randrange(100):02d}" for _ in range(100_000))
    rows = spark.createDataFrame([(1, text), *words], "doc_id bigint, text string")
    found = pii.find_personal_data(rows).where("doc_id = 1").first()
    assert not found.base and len(found.added) < 100
