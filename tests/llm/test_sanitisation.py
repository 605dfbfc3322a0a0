"""Tests for PII sanitisation. All names, addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pyarrow as pa

from callyield.llm.queries import personal_data
from callyield.llm.sanitisation import RULES, DisclosureSettings, sanitise
from callyield.llm.spans import find_rule_spans
from callyield.llm.words import normalize_texts, split_normalized_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    sorted_ids,
    random_text,
)
from tests.support.tables import read_table_rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    reversed_digits = digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_spans_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"0125.. -+@_(é",
        "a",
        "a@b.c",
        "255.",
        "256.",
        "007",
        "1.2.3",
        "+44 20 7946",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    assert find_rule_spans(pa.array(texts), RULES) == list(map(plain_spans, texts))


def test_scans_long_character_runs_in_linear_time():
    text = (
        "a" * 300_000 + " x@y.z " + "1" * 300_000 + " 1.2.3.4 " + "9" * 9000 + ".1.1.1"
    )
    assert [span.kind for span in find_rule_spans(pa.array([text]), RULES)[0]] == [
        "email",
        "ip",
    ]


def test_sanitises_quasi_identifiers_in_all_documents(spark):
    texts = [random_text(seed, 40) + " zinc" for seed in range(60)]
    for seed in range(5):
        texts.append(
            f"{random_text(seed, 1)} Zimbrel {random_text(seed + 9, 1)} Qoxwall zinc oboist {seed} j.z@example.org"
        )
    texts += [
        "😀 Zimbrel and Qoxwall, oboist, like zinc",
        "a musician and a loner: solo@example.org",
    ]
    texts += ["a musician"] * 30 + [
        f"0 1 2 3 4 {random_text(seed + 9, 1)}" for seed in range(30)
    ]
    results = collect_by_id(
        sanitise(
            documents(spark, texts), DisclosureSettings(broader={"oboist": "musician"})
        )
    )

    assert results[65].sanitised == "😀 zi* and , musician, like zinc"
    assert results[65].spans == [
        (2, 9, "generalised"),
        (14, 21, "removed"),
        (23, 29, "generalised"),
    ]
    assert results[60].sanitised.endswith(" zinc musician 0 [EMAIL]")
    assert results[66].sanitised == "a musician and a loner: [EMAIL]"
    assert all(
        results[doc_id].sanitised == texts[doc_id] and not results[doc_id].spans
        for doc_id in range(60)
    )


def test_normalization_preserves_word_offsets_for_all_unicode_characters():
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = pa.array([" ".join(f"A{char}b" for char in chars)])
    words = split_normalized_words(texts)
    normalized = normalize_texts(texts)[0].as_py()
    assert len(normalized) == 4 * len(chars) - 1 and set(normalized[::4]) == {"a"}
    assert words.distinct.take(words.codes).equals(
        pa.array(filter(None, normalized.split(" ")))
    )


def test_generalisation_is_batched_and_limited_to_whole_words_outside_entities(spark):
    class BatchOnlySettings(DisclosureSettings):
        def general_forms(self, terms):
            if len(terms) == 1:
                raise ValueError("one call for one word")
            return super().general_forms(terms)

    expected_by_text = {
        "ZIMBREL zimbrel,Zimbrel": "zi* zi*,zi*",
        "zimbrels unzimbrel Zimbrel é_Ünzig ünzigs": "zimbrels unzimbrel zi* é_ün* ünzigs",
        "İȺ😀 zimbrel@example.net\u2014Zimbrel\u00a0ÜNZIG\n": "İȺ😀 [EMAIL]\u2014zi*\u00a0ün*\n",
        "Zimbrel Ünzig j.z@example.org": "zi* ün* [EMAIL]",
        "Ünzig Zimbrel j.z@example.org": "ün* zi* [EMAIL]",
    }
    texts = [
        *expected_by_text,
        *["Ünzig Zimbrel j.z@example.org"] * 40,
        *["zinc üns", None] * 200,
    ]
    results = collect_by_id(sanitise(documents(spark, texts), BatchOnlySettings()))
    expected = [expected_by_text.get(text, text or "") for text in texts]
    assert [results[doc_id].sanitised for doc_id in range(len(texts))] == expected


def test_duplicate_texts_do_not_create_quasi_identifiers(spark):
    texts = ["write to Zimbrel at j.z@example.org"] * 20 + [
        random_text(seed, 20) for seed in range(40)
    ]
    assert (
        collect_by_id(sanitise(documents(spark, texts)))[0].sanitised
        == "write to Zimbrel at [EMAIL]"
    )


def test_detects_quasi_identifier_in_signature_shared_by_distinct_texts(spark):
    bodies = [f"{random_text(seed, 30)} Regards, Jane" for seed in range(4)]
    texts = [f"{body} Zimbrel, j.z@example.org" for body in bodies] + bodies * 10
    results = collect_by_id(sanitise(documents(spark, texts)))
    expected = [f"{body} , [EMAIL]" for body in bodies] + bodies * 10
    assert [results[doc_id].sanitised for doc_id in range(len(texts))] == expected


def test_counts_cooccurrence_in_every_duplicate_regardless_of_distance(spark):
    bodies = [random_text(seed, 200) for seed in range(2)] * 5
    texts = [f"Zimbrel {body} j.z@example.org" for body in bodies] + bodies * 5
    results = collect_by_id(
        sanitise(documents(spark, texts), DisclosureSettings(strictness=1))
    )
    expected = [f" {body} [EMAIL]" for body in bodies] + bodies * 5
    assert [results[doc_id].sanitised for doc_id in range(len(texts))] == expected


def test_report_includes_every_pattern_match(spark, tiny_dir):
    report = collect_by_id(personal_data(spark, tiny_dir))
    kinds = list(REFERENCE_RULES)
    for doc in read_table_rows(tiny_dir, "documents"):
        spans = sorted(
            plain_spans(doc["text"] or ""),
            key=lambda span: (span[0], kinds.index(span[2])),
        )
        entries, row = [f"{kind}:{start}:{end}" for start, end, kind in spans], report[
            doc["doc_id"]
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[2] == kind for span in spans) for kind in kinds
        ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "at 10.0.0.1"),
        (7, "at 10.0.0.1"),
        (7, "at 10.0.0.1"),
    ]
    results = sanitise(documents(spark, rows)).collect()
    assert sorted_ids(results) == sorted_ids(rows)
    assert sorted(row.sanitised for row in results) == sorted(
        [text or "" for _, text in EDGE_CASE_ROWS] + ["at [IP]"] * 3
    )
    assert [row.spans for row in results if row.spans] == [[(3, 11, "ip")]] * 3
    assert sanitise(documents(spark, [])).collect() == []
