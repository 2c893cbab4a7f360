"""Tests comparing payload parsing with Python's JSON parser, using synthetic and deliberately corrupted bodies."""

import json
import math
import random

from cardsift.runtime import create_local_dataframe
from cardsift.schema import FEATURES, NUMERICS, PAYLOAD_SCHEMA
from cardsift.sources.payloads import parse_payloads, extract_payload_features
from tests.awkward import MALFORMED_BODIES, WELL_FORMED_BODIES, make_payload_body
from tests.support import collect_records

FIELD_NAMES = ["amt", "gender", "zip", "category_home", "note", "Amt", "_amt", 'é"']
MUTATION_TOKENS = ["", *'[]{}",: 0-.e\\', "null"]
NUMBERS = [0, 1, -1, 0.8, -2.5, 1e-300, 0.1 + 0.2, 123456789012345, 1.0, None]
EDGE_CASE_VALUES = [
    "F",
    "1",
    "_",
    "é😀\n",
    'a"b\\',
    True,
    [],
    [[1]],
    {"data": []},
    {"data": [[1]]},
    1e15,
    10**40,
    math.nan,
]


def generate_random_body(rng):
    columns = rng.sample(FIELD_NAMES, rng.randint(0, 4))
    rows = [
        [
            rng.choice(EDGE_CASE_VALUES if rng.random() < 0.06 else NUMBERS)
            for _ in columns
        ]
        for _ in range(rng.randint(0, 3))
    ]
    body = make_payload_body(columns, rows)
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        offset = rng.randint(0, len(body))
        body = (
            body[:offset]
            + rng.choice(MUTATION_TOKENS)
            + body[offset + rng.randrange(2) :]
        )
    return body


def expected_rows(body):
    """Return the body's feature rows, or None if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        frame = json.loads(body, parse_constant=reject_constant)["dataframe_split"]
        columns, rows = frame["columns"], frame["data"]
    except (ValueError, TypeError, KeyError):
        return None
    if (
        type(columns) is not list
        or type(rows) is not list
        or any(type(name) is not str for name in columns)
    ):
        return None
    if len(set(columns)) < len(columns) or any(
        type(row) is not list or len(row) != len(columns) for row in rows
    ):
        return None
    features = [
        {name: dict(zip(columns, row)).get(name, 0) for name in FEATURES}
        for row in rows
    ]
    values = [value for row in features for value in row.values() if value is not None]
    if any(type(value) not in (int, float) or abs(value) >= 1e15 for value in values):
        return None
    return [
        {
            name: value if name in NUMERICS else int(value or 0)
            for name, value in row.items()
        }
        for row in features
    ]


def test_fuzzed_bodies_match_reference_parser(spark):
    rng = random.Random(9)
    bodies = [
        *WELL_FORMED_BODIES,
        *MALFORMED_BODIES,
        *(generate_random_body(rng) for _ in range(20_000)),
    ]
    payloads = [
        {"payload_id": payload_id, "body": body}
        for payload_id, body in enumerate(bodies)
    ]
    parsed_df = parse_payloads(create_local_dataframe(spark, payloads, PAYLOAD_SCHEMA))
    actual = {
        row.payload_id: []
        for row in parsed_df.filter("is_well_formed").select("payload_id").collect()
    }
    for row in collect_records(
        extract_payload_features(parsed_df), "payload_id", "row_no"
    ):
        actual[row["payload_id"]].append({name: row[name] for name in FEATURES})
    assert 0.3 * len(bodies) < len(actual) < 0.7 * len(bodies)
    assert [
        body
        for payload_id, body in enumerate(bodies)
        if actual.get(payload_id) != expected_rows(body)
    ] == []


def test_large_payload_preserves_row_count_and_order(spark):
    payload = {
        "payload_id": 1,
        "body": make_payload_body(["amt"], [[i] for i in range(200_000)]),
    }
    features_df = extract_payload_features(
        parse_payloads(create_local_dataframe(spark, [payload], PAYLOAD_SCHEMA))
    )
    assert features_df.selectExpr("count(*)", "count_if(amt = row_no)").first() == (
        200_000,
        200_000,
    )
