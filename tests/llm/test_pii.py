"""Tests for PII detection. Every address and number here is synthetic or a published test value."""

import hashlib
import re
from random import Random

from duecourse.llm import queries
from duecourse.llm.pii import BASE_RECOGNIZERS, detect_pii
from tests.llm.corpus import documents, read_texts
from tests.support import assert_rows_equal


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_valid_card_number(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), match.end(), pii_type)
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_spans(spark, texts, **options):
    spans_by_doc = dict(
        detect_pii(documents(spark, enumerate(texts)), **options).collect()
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_report_matches_reference_rules(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for start, end, pii_type in spans
        )
        counts = [
            sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = [
        (
            *row[:6],
            ",".join(
                span
                for span in row.spans.split(",")
                if span.partition(":")[0] in REFERENCE_RULES
            ),
        )
        for row in queries.personal_data_report(spark, corpus_dir).collect()
    ]
    assert_rows_equal(report, expected)


def test_spans_in_random_fragments_match_reference_rules(spark):
    rng = Random(1)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        ".1",
        "1.2.3",
        "0255",
        "256",
        " ",
        "-",
        "+",
        "+1 (555)",
        "_",
        "😀",
        "\n",
        "٣",
    ]
    fragments += ["4111111111111111", "4111 1111", "555-0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans]
        for spans in collect_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    ]
    assert actual == list(map(reference_spans, texts))
    assert {span[2] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " a@b.c",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 30_000,
        "+1" * 100_000,
    ]
    long_number, trailing_email, long_email, many_emails, phone_prefixes = (
        collect_spans(spark, texts)
    )
    assert long_number == phone_prefixes == []
    assert [span[:3] for span in trailing_email + long_email] == [
        (300_001, 300_006, "email"),
        (0, 200_003, "email"),
    ]
    assert [span.start for span in many_emails] == list(range(2, 240_000, 8))


def test_validates_additional_pii_types(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE89370400440532013001": [],
        "routing 011000015": ["routing"],
        "routing 011000016": [],
        "room 12345 4111111111111111": ["adjoined_card"],
        "room 12345 4111111111111112": [],
        "ssn 219-09-9999": ["ssn"],
        "ssn 000-09-9999": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, list(cases))
    ] == list(cases.values())


def test_context_words_adjust_score_and_are_required_for_weak_patterns(spark):
    cases = {
        "4111111111111111": [0.65],
        "Visa: 4111111111111111": [1.0],
        "4111111111111111 is the invoice": [0.35],
        "visa" + " filler" * 10 + " 4111111111111111": [0.65],
        "advisable 4111111111111111": [0.65],
        "(555) 555-0100": [],
        "call (555) 555-0100": [0.65],
        "219-09-9999": [],
    }
    assert [
        [span.score for span in spans] for spans in collect_spans(spark, list(cases))
    ] == list(cases.values())
