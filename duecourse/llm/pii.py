"""PII detection using only built-in column functions.

A regex finds candidate spans, a checksum or format rule validates them, and context words adjust each span's
score. Detection is a single projection, with no shuffle and no Python code on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_overlap,
    arrays_zip,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from duecourse.llm.documents import select_id_and_text

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

# Words that usually indicate a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``clue`` is a cheap prefilter regex that every ``pattern`` match satisfies."""

    kind: str
    pattern: str
    clue: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: Sequence[str]
    always_kept: bool = False


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(split(digits, "").cast("array<int>"), term_fn)
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


def passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _digit_sum(reverse(_extract_digits(value)), luhn_term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and check that mod 97 is 1."""

    def compute_remainder(iban: Column) -> Column:
        characters = split(concat(substr(iban, lit(5)), substring(iban, 1, 4)), "")
        numbers = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )

    return _let(replace(value, lit(" ")), compute_remainder) == 1


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(_extract_digits(value)).between(min_digits, max_digits)


def _is_card(value: Column) -> Column:
    return when(_has_digit_count(value, 14, 19), passes_luhn(value)).otherwise(False)


def _is_phone(value: Column) -> Column:
    return _has_digit_count(value, 10, 15)


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_routing_number(value: Column) -> Column:
    return (
        _digit_sum(value, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "cvv",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
)

# Lookbehinds limit the patterns to leftmost starts, and possessive quantifiers prevent backtracking. They match the
# same text as the naive patterns, but in linear time and without deep recursion on long alphanumeric runs.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirms=lambda value: lit(True),
        score=0.85,
        context_words=("contact", "correo", "courriel", "email", "mail", "mailto"),
        always_kept=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]",
        confirms=_is_ip_address,
        score=0.6,
        context_words=("address", "client", "host", "ip", "ipv4", "server"),
        always_kept=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _is_card,
        0.65,
        CARD_CONTEXT_WORDS,
        always_kept=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        _is_phone,
        0.6,
        PHONE_CONTEXT_WORDS,
        always_kept=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        clue="[A-Z][0-9]",
        confirms=passes_mod_97,
        score=0.8,
        context_words=(
            "account",
            "bank",
            "compte",
            "cuenta",
            "iban",
            "konto",
            "transfer",
        ),
    ),
    # Catch a card number adjacent to another number, where the combined digit sequence fails validation.
    Recognizer(
        kind="adjoined_card",
        pattern=r"(?<=[0-9][ -])[3-6][0-9]{13,18}(?![0-9])|(?<![0-9])[3-6][0-9]{13,18}(?=[ -][0-9])",
        clue="[0-9]",
        confirms=_is_card,
        score=0.55,
        context_words=CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        clue="[0-9]",
        confirms=_is_social_security_number,
        score=0.4,
        context_words=("security", "social", "ssn", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        "[0-9]",
        _is_routing_number,
        0.25,
        ("aba", "bank", "routing"),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        clue="[0-9]",
        confirms=_is_phone,
        score=0.3,
        context_words=PHONE_CONTEXT_WORDS,
    ),
)


def _prefix_sums(numbers: Column, count: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one sum at a time would take quadratic time."""

    def add_shifted(totals: Column, step: Column) -> Column:
        zeros = array_repeat(lit(0), F.pow(2, step).cast("int"))
        return zip_with(
            totals,
            F.slice(concat(zeros, totals), 1, count),
            lambda total, shifted: total + shifted,
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), numbers, add_shifted)


def _build_candidates(matches: Column, gaps: Column) -> Column:
    """Return each match with its surrounding text (up to the adjacent matches) and its end offset."""
    count = size(matches)
    before = F.slice(gaps, 1, count)
    after = F.slice(gaps, 2, count)
    ends = _prefix_sums(
        zip_with(before, matches, lambda gap, match: length(gap) + length(match)), count
    )
    fields = "value: string, before: string, after: string, end: int"
    return arrays_zip(matches, before, after, ends).cast(f"array<struct<{fields}>>")


def _score_candidate(candidate: Column, recognizer: Recognizer) -> Column:
    def adjust_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            return arrays_overlap(
                context, array(*map(lit, words)).cast("array<string>")
            ).cast("int")

        bonus = contains_any(recognizer.context_words)
        penalty = contains_any(NEGATIVE_CONTEXT_WORDS)
        return recognizer.score + CONTEXT_BONUS * bonus - CONTEXT_PENALTY * penalty

    width = lit(CONTEXT_CHARS)
    window = concat_ws(
        " ",
        substr(candidate["before"], -width),
        substr(candidate["after"], lit(1), width),
    )
    score = _let(split(lower(window), r"[^\p{L}0-9]+"), adjust_score)
    return F.round(greatest(lit(0.0), least(lit(1.0), score)), 2)


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    def to_span(candidate: Column) -> Column:
        return struct(
            (candidate["end"] - length(candidate["value"])).alias("start"),
            lit(rank).alias("rank"),
            candidate["end"].alias("end"),
            lit(recognizer.kind).alias("kind"),
            _score_candidate(candidate, recognizer).alias("score"),
        )

    def build_valid_spans(matches: Column) -> Column:
        candidates = _let(
            split(text, recognizer.pattern),
            lambda gaps: _build_candidates(matches, gaps),
        )
        spans = transform(
            F.filter(
                candidates, lambda candidate: recognizer.confirms(candidate["value"])
            ),
            to_span,
        )
        accepted_spans = (
            spans
            if recognizer.always_kept
            else F.filter(spans, lambda span: span["score"] >= min_score)
        )
        return when(size(matches) > 0, accepted_spans)

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), build_valid_spans)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of (start, end, kind, score) spans, sorted by start and then by order in ``recognizers``.

    Offsets are zero-based code point positions, and ends are exclusive. Spans of the same kind never overlap. A match
    that fails validation is dropped without retrying its substrings. ``min_score`` applies unless the recognizer sets
    ``always_kept``.
    """
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def search(content: Column) -> Column:
        def run_recognizers(hits: Column) -> Column:
            return array(
                *(
                    when(
                        hits[prefilters.index(recognizer.clue)],
                        _find_spans(content, recognizer, rank, min_score),
                    )
                    for rank, recognizer in enumerate(recognizers)
                )
            )

        return _let(array(*map(content.rlike, prefilters)), run_recognizers)

    all_spans = flatten(F.filter(_let(text, search), lambda spans: spans.isNotNull()))
    return transform(sort_array(all_spans), lambda span: span.dropFields("rank"))


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``find_pii_spans``) for each row.

    Rows are processed independently, so null and duplicate ids pass through. Null or empty text yields no spans.
    """
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return select_id_and_text(documents).select("doc_id", spans.alias("spans"))
