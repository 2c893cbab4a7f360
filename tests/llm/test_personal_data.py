"""Tests for PII detection and redaction. Addresses and card, account and phone numbers are synthetic or published test values."""

import hashlib
import random
import re

from cardsift.llm.personal_data import (
    CORE_RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from cardsift.llm.queries import personal_data_spans
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_regex_reference(spark):
    rng = random.Random(9)
    fragments = [
        *"@._+- (\n😀é",
        "a",
        "7",
        "a@b.c",
        "_d@e.f",
        "10.0.0.255",
        "00001.256",
        CARD,
        "+49 30 1234567",
        "000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    actual = find_personal_data(
        make_documents(spark, texts), CORE_RECOGNIZERS
    ).collect()
    assert [[span[:3] for span in row.spans] for row in actual] == list(
        map(plain_spans, texts)
    )


def test_detection_scores_depend_on_checksums_and_context(spark):
    expected = {
        f"pay to {IBAN}.": [("iban", 0.85)],
        f"Konto {IBAN.replace(' ', '')}": [("iban", 1.0)],
        f"pay to {IBAN.replace('32', '33')}.": [],
        "SSN: 219-09-9999": [("ssn", 0.65)],
        "SSN: 666-09-9999": [],
        "part 219-09-9999": [],
        "202-555-0143 (téléphone)": [("tel", 0.6)],
        "202-555-0143": [],
        f"invoice {CARD}": [("card", 0.55)],
        "4111111111111112 4111111111111111": [("pan", 0.6)],
        "order 4111111111111112 4111111111111111": [("pan", 0.6)],
        "4111111111111112 4111111111111111 (order)": [],
        "+1 (202) 555-0143": [("phone", 0.7)],
    }
    actual = find_personal_data(make_documents(spark, expected)).collect()
    assert [[(span.kind, span.score) for span in row.spans] for row in actual] == list(
        expected.values()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected = {
        "\ufeff😀 a@b.example\ufeff and 10.0.0.1!": "\ufeff😀 [EMAIL]\ufeff and [IP]!",
        "+4930123456789@10.0.0.1": "[EMAIL]",
        f"x{CARD}@b.example y": "x[CARD] y",
        "a@b.c " * 20_000: "[EMAIL] " * 20_000,
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "1" * 200_000,
                "1 " * 100_000,
                "a" * 200_000 + "@",
            ]
        },
    }
    rows = [*enumerate(expected), (None, "a@b.c"), (None, "a@b.c")]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_COLUMNS), "spans", "x", "span"
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        *expected.values(),
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_query_hashes_core_spans_without_python_udfs_or_shuffle(spark, tmp_path):
    make_documents(spark, ["ssn 219-09-9999 é a@b.c", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = personal_data_spans(spark, str(tmp_path))
    assert sorted(row[:7] for row in result_df.collect()) == [
        (
            0,
            1,
            0,
            0,
            0,
            hashlib.sha256(b"email:18:23").hexdigest(),
            "ssn:4:15,email:18:23",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
