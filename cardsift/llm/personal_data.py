"""Detect and redact personal data (PII) using only built-in Spark SQL functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words
adjust their score. Everything runs as one expression per row, with no shuffle and no Python workers.
Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are integer percentages.
MIN_SCORE = 50
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20

# Context window size on each side of a span. The window stops at adjacent matches of the same pattern.
CONTEXT_CHARS = 40

# Context words suggesting that a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
    "dummy",
    "sample",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Every match of ``pattern`` must contain a digit or an @ sign, since texts with neither are skipped.
    Spans from a ``fallback`` recognizer are reported only if no other span contains them.
    """

    kind: str
    pattern: str
    score: int
    supporting_words: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None
    fallback: bool = False


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise inline the expression at each use."""
    return F.transform(F.array(value), body)[0]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(_split_characters(F.reverse(_extract_digits(value))), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(_split_characters(rotated), F.lit(0), update_remainder) == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# Possessive quantifiers and lookbehinds do not change the matches. They keep search time linear and stack depth
# constant on very long runs of letters or digits. These four meet MIN_SCORE even with the context penalty.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        85,
        ("mail", "email", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        70,
        ("ip", "host", "client"),
        _has_valid_octets,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 75, _CARD_WORDS, _passes_luhn),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 70, _PHONE_WORDS, _has_phone_length
    ),
)

# The fallbacks also detect a card or phone number followed by another number, where the combined match is invalid.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        85,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        35,
        ("ssn", "social security"),
        _is_valid_ssn,
    ),
    Recognizer(
        "pan",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b",
        60,
        _CARD_WORDS,
        _passes_luhn,
        fallback=True,
    ),
    Recognizer(
        "tel",
        r"(?:\+1 )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        55,
        _PHONE_WORDS,
        fallback=True,
    ),
    Recognizer(
        "tel",
        r"(?<![0-9-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        30,
        _PHONE_WORDS,
        fallback=True,
    ),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(n log n), doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return _let(values.cast("array<int>"), scan)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(
        rf"(?iU)\b(?:{'|'.join(map(re.escape, words)) or '(?!)'})\b"
    ).cast("int")


def _find_recognizer_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return one recognizer's validated, scored spans. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            window_size = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], window_size), F.left(gaps[i + 1], window_size)
            )
            has_positive = _contains_any_word(context, recognizer.supporting_words)
            has_negative = _contains_any_word(context, NEGATIVE_CONTEXT_WORDS)
            span = F.struct(
                (ends[i] - F.length(value)).alias("start"),
                (-ends[i]).alias("minus_end"),
                F.lit(recognizer.fallback).alias("fallback"),
                F.lit(order).alias("order"),
                F.least(
                    recognizer.score
                    + CONTEXT_BONUS * has_positive
                    - CONTEXT_PENALTY * has_negative,
                    F.lit(100),
                ).alias("score"),
            )
            return (
                F.when(recognizer.confirm(value), span) if recognizer.confirm else span
            )

        return F.array_compact(F.transform(matches, build_span))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return _let(
            _prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        return _let(
            F.when(F.size(matches) > 0, F.split(text, recognizer.pattern)),
            lambda gaps: locate_matches(matches, gaps),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score from 0 to 1) structs, sorted by start and then recognizer order.

    Each recognizer's matches are leftmost and non-overlapping. If a match fails validation, its substrings
    are not retried. Spans of different kinds may overlap. Null text yields an empty array.
    """
    kinds = F.array(*(F.lit(recognizer.kind) for recognizer in recognizers))

    def drop_contained_fallbacks(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: ~span.fallback
                | (i == 0)
                | (-span.minus_end > F.get(max_ends, i - 1)),
            )

        return _let(
            _prefix_scan(F.transform(spans, lambda span: -span.minus_end), F.greatest),
            filter_spans,
        )

    def to_output_span(span: Column) -> Column:
        end = (-span.minus_end).alias("end")
        score = (span.score / 100).alias("score")
        return F.struct(
            kinds[span.order].alias("kind"), span.start.alias("start"), end, score
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("start", "order", "minus_end", "score")
            )
        )

    def find_spans(valid_text: Column) -> Column:
        candidates = F.concat(
            *(
                _find_recognizer_spans(valid_text, recognizer, order)
                for order, recognizer in enumerate(recognizers)
            )
        )
        confident_spans = F.sort_array(
            F.filter(candidates, lambda span: span.score >= min_score)
        )
        accepted_spans = _let(confident_spans, drop_contained_fallbacks)
        return F.transform(
            F.sort_array(F.transform(accepted_spans, to_sort_key)), to_output_span
        )

    return F.when(
        text.rlike("[0-9@]"), _let(F.make_valid_utf8(text), find_spans)
    ).otherwise(F.array())


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""

    def build_redacted_text(
        pii_spans: Column, utf32: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= previous_end,
                F.concat(slice_text(previous_end, span.start), placeholder),
            )

        tail = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.octet_length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(pii_spans, build_segment), ""), tail)

    def redact(pii_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not have to scan the preceding text.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        max_ends = _prefix_scan(
            F.transform(pii_spans, lambda span: span.end), F.greatest
        )
        redacted = _let(
            utf32,
            lambda utf32: _let(
                max_ends,
                lambda max_ends: build_redacted_text(pii_spans, utf32, max_ends),
            ),
        )
        return F.when(F.size(pii_spans) > 0, redacted).otherwise(text)

    return _let(spans, redact)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in ``text`` for every input row, including duplicates and null ids."""
    return docs.select(
        "doc_id", detect_pii_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and other columns. Null text and text without PII are unchanged."""
    return docs.withColumn(
        "text",
        redact_spans(
            F.col("text"), detect_pii_spans(F.col("text"), recognizers, min_score)
        ),
    )
