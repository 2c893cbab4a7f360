"""Tests with hand-computed expected values for reports that are otherwise only checked against reference SQL."""

import json
from datetime import date

import pytest

from cardsift.queries import features, quality, reporting
from cardsift.schema import FEATURES, NUMERICS
from tests.awkward import (
    DAY,
    JULY,
    JULY_SECONDS,
    NAN,
    make_logistic_version,
    make_transaction,
)
from tests.support import write_tables

# Standardizes amounts with mean 100 and scale 50, and predicts fraud exactly when the amount exceeds 100.
AMOUNT_ONLY_MODEL = {
    **make_logistic_version(1, intercept=0.0),
    "scaler": [{"feature": name, "mean": 100.0, "scale": 50.0} for name in NUMERICS],
    "weights": [{"feature": name, "weight": float(name == "amt")} for name in FEATURES],
}

# Each row is (day offset from 1 July, card number, amount, label).
HOLDOUT = [
    (0, 1, 200.0, 1),
    (0, 1, 50.0, 1),
    (0, 2, 150.0, 0),
    (6, None, 0.0, 0),
    (7, 1, -50.0, 1),
    (31, 2, 300.0, 1),
    (31, 2, NAN, 1),
    (31, 3, 400.0, None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    holdout_rows = [
        make_transaction(
            i,
            unix_time=JULY_SECONDS + day_offset * DAY,
            cc_num=cc_num,
            amt=amt,
            is_fraud=label,
        )
        for i, (day_offset, cc_num, amt, label) in enumerate(HOLDOUT)
    ]
    first_txn = make_transaction(1)
    second_txn = make_transaction(2)
    invalid_txn = make_transaction(3, amt=NAN, gender="f")
    reexported_txns = [
        {**first_txn, "row_idx": 11},
        {**first_txn, "row_idx": 12, "amt": 1.0},
        {**second_txn, "row_idx": 13, "is_fraud": 1},
    ]
    payloads = [
        (["amt", "gender", "note"], [[1.5, 0.8, None], [None, 1.0, 2]]),
        (["gender"], []),
        (["amt"], [[1, 2]]),
    ]
    bodies = [
        json.dumps({"dataframe_split": {"columns": columns, "data": rows}})
        for columns, rows in payloads
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        model_versions=[AMOUNT_ONLY_MODEL],
        holdout_txns=holdout_rows,
        card_txns=[
            first_txn,
            first_txn,
            second_txn,
            invalid_txn,
            invalid_txn,
            *reexported_txns,
        ],
        serving_payloads=[
            {"payload_id": i, "received_at": JULY, "body": body}
            for i, body in enumerate(bodies)
        ],
    )


def test_metrics_by_day(spark, data_dir):
    assert sorted(reporting.metrics_by_day(spark, data_dir).collect()) == [
        (date(2024, 7, 1), 1, 1, 1, 0, 1 / 3, 0.5, 0.5, 0.5),
        (date(2024, 7, 7), 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.5),
        (date(2024, 7, 8), 0, 0, 1, 0, 0.0, 0.0, 0.0, 0.0),
        (date(2024, 8, 1), 1, 0, 0, 0, 1.0, 1.0, 1.0, 1.0),
    ]


def test_metrics_by_card(spark, data_dir):
    assert set(reporting.metrics_by_card(spark, data_dir).collect()) == {
        (1, 1, 0, 2, 0, 1 / 3, 200.0, 0.0),
        (2, 1, 1, 0, 0, 1.0, 300.0, 0.0),
        (None, 0, 0, 0, 1, 0.0, 0.0, 0.0),
    }


def test_classification_metrics(spark, data_dir):
    assert sorted(reporting.classification_metrics(spark, data_dir).collect()) == [
        ("accuracy", 0.5, "0.5000"),
        ("f1", 4 / 7, "0.5714"),
        ("recall", 0.5, "0.5000"),
    ]


def test_scaler_drift_by_month(spark, data_dir):
    july, august = sorted(
        features.scaler_drift_by_month(spark, data_dir)
        .filter("feature = 'amt'")
        .collect()
    )
    assert july == (
        date(2024, 7, 1),
        "amt",
        5,
        pytest.approx(-0.6),
        pytest.approx((19 / 5 - 0.36) ** 0.5),
    )
    assert august == (date(2024, 8, 1), "amt", 2, 5.0, 1.0)


def test_duplicate_profile(spark, data_dir):
    assert sorted(quality.duplicate_profile(spark, data_dir).collect()) == [
        ("card_txns", 8, 6, 5, 3, 2, 1),
        ("holdout_txns", 8, 8, 8, 8, 0, 0),
    ]


def test_unusable_transactions(spark, data_dir):
    assert quality.unusable_transactions(spark, data_dir).collect() == [
        (3, f"{3:032x}", ["amt", "gender"])
    ]


def test_payload_signature_check(spark, data_dir):
    column_stats = {
        row[0]: row[1:]
        for row in quality.payload_signature_check(spark, data_dir).collect()
    }
    assert len(column_stats) == 23
    assert [column_stats[name] for name in ("amt", "gender", "zip", "note")] == [
        ("double", 1, 1, 1, 0),
        ("bigint", 2, 0, 0, 1),
        ("double", 0, 2, 0, 0),
        (None, 1, 1, 1, 0),
    ]
