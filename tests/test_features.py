"""Tests for feature scaling and encoding edge cases not covered by the sample tables."""

import numpy as np
import pytest

from cardsift.operators.features import encode_for_serving, enforce_signature
from cardsift.operators.scaling import (
    Scaler,
    fit_daily_scalers,
    fit_scaler,
    standardize,
)
from cardsift.operators.vocabulary import fit_vocabulary, one_hot_encode_columns
from cardsift.runtime import create_local_dataframe
from cardsift.schema import FEATURE_SCHEMA, FEATURES, RAW_SCHEMA
from tests.awkward import DAY, NAN, scaler, make_transaction
from tests.support import collect_records


def create_transactions_df(spark, rows):
    return create_local_dataframe(spark, rows, RAW_SCHEMA)


def test_scaler_handles_constant_and_all_nan_columns(spark):
    train_df = create_transactions_df(
        spark, [make_transaction(i, amt=0.1, lat=NAN, zip=2**i) for i in range(3)]
    )
    fitted_scaler = fit_scaler(train_df)
    assert (fitted_scaler.means["amt"], fitted_scaler.scales["amt"]) == (0.1, 1.0)
    assert (fitted_scaler.means["lat"], fitted_scaler.scales["lat"]) == (None, None)
    assert fitted_scaler.scales["zip"] == pytest.approx(np.std([1, 2, 4]))
    scaled_row = standardize(
        create_transactions_df(spark, [make_transaction(9, amt=2.1)]), fitted_scaler
    ).first()
    assert (scaled_row.amt, scaled_row.lat) == (2.0, None)


def test_scaler_fits_only_available_numeric_columns(spark):
    assert fit_scaler(spark.range(3).selectExpr("id AS zip", "'x' AS city")).means == {
        "zip": 1.0
    }


def test_scale_is_numerically_stable_with_large_offset(spark):
    values = np.random.default_rng(1).integers(0, 1000, 600)
    rows = [
        make_transaction(i, zip=value + 10**12, unix_time=i // 20 * DAY)
        for i, value in enumerate(values.tolist())
    ]
    assert fit_scaler(create_transactions_df(spark, rows)).scales[
        "zip"
    ] == pytest.approx(values.std(), rel=1e-6)
    daily_stats = collect_records(
        fit_daily_scalers(create_transactions_df(spark, rows)).filter(
            "feature = 'zip'"
        ),
        "txn_day",
    )
    assert [row["scale"] for row in daily_stats] == pytest.approx(
        [values[:end].std() for end in range(20, 601, 20)], rel=1e-6
    )


def test_serving_encoding_fills_missing_features_with_zeros(spark):
    input_df = spark.range(1).selectExpr("170 AS amt", "'private' AS street")
    encoded_df = encode_for_serving(input_df, Scaler.from_records(scaler()))
    assert collect_records(encoded_df) == [{**dict.fromkeys(FEATURES, 0), "amt": 1.0}]


def test_enforce_signature_fills_casts_reorders_and_drops_columns(spark):
    input_df = spark.range(1).selectExpr(
        "'x' AS extra",
        "-1.9D AS category_home",
        "double('NaN') AS gender",
        "int(NULL) AS lat",
        "3 AS amt",
    )
    result_df = enforce_signature(input_df)
    assert result_df.schema.simpleString() == FEATURE_SCHEMA.simpleString()
    assert collect_records(result_df) == [
        {**dict.fromkeys(FEATURES, 0), "amt": 3.0, "lat": None, "category_home": -1}
    ]


def test_one_hot_encoding_uses_training_vocabulary(spark):
    train_df = spark.createDataFrame(
        [("it's",), ("a.b",), (None,), ("a.b",)], "category string"
    )
    holdout_df = spark.createDataFrame(
        [(1, "it's"), (2, "unseen"), (3, None)], "id int, category string"
    )
    encoded_df = one_hot_encode_columns(holdout_df, fit_vocabulary(train_df))
    assert encoded_df.columns == ["id", "category_a.b", "category_it's"]
    assert sorted(encoded_df.collect()) == [(1, 0, 1), (2, 0, 0), (3, 0, 0)]
