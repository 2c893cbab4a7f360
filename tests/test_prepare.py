"""Tests for class balancing and end-to-end data preparation."""

import re
from collections import Counter

import numpy as np
import pytest
from cardsift.queries import sampling, sampling_sql
from cardsift.runtime import create_local_dataframe
from cardsift.schema import FEATURE_ROW_SCHEMA, FEATURES, NUMERICS, RAW_SCHEMA
from tests.awkward import feature_row
from tests.support import assert_same_rows, to_feature_matrix, collect_records, run_sql

IS_INTEGER = np.array([name not in NUMERICS for name in FEATURES])


def create_original_samples_df(spark, n_legitimate, n_fraud):
    rows = [
        feature_row(i, is_fraud=int(i < n_fraud)) for i in range(n_legitimate + n_fraud)
    ]
    return create_local_dataframe(spark, rows, FEATURE_ROW_SCHEMA).withColumnRenamed(
        "line_no", "row_idx"
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_smote_interpolates_between_minority_rows_and_exact_neighbours(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    balanced_df = sampling.smote_balance(spark, data_dir)
    usable_by_idx = {
        row["row_idx"]: row
        for row in run_sql(data_dir, sampling_sql.USABLE_FEATURES).to_pylist()
    }
    original_df = balanced_df.filter(
        "NOT is_synthetic AND neighbour_row_idx IS NULL AND gap IS NULL"
    )
    assert_same_rows(
        collect_records(original_df.select("row_idx", "is_fraud", *FEATURES)),
        list(usable_by_idx.values()),
    )

    synthetic_rows = collect_records(balanced_df.filter("is_synthetic"))
    label_counts = Counter(
        row["is_fraud"] for row in [*usable_by_idx.values(), *synthetic_rows]
    )
    assert label_counts[0] == label_counts[1]
    exact_pairs = run_sql(data_dir, sampling_sql.MINORITY_NEIGHBOURS).to_pylist()
    assert {(row["row_idx"], row["neighbour_row_idx"]) for row in synthetic_rows} <= {
        (pair["row_idx"], pair["neighbour_row_idx"]) for pair in exact_pairs
    }
    start, end = (
        to_feature_matrix(usable_by_idx[row[idx_col]] for row in synthetic_rows)
        for idx_col in ("row_idx", "neighbour_row_idx")
    )
    interpolated = start + np.array([[row["gap"]] for row in synthetic_rows]) * (
        end - start
    )
    np.testing.assert_allclose(
        to_feature_matrix(synthetic_rows),
        np.where(IS_INTEGER, np.trunc(interpolated), interpolated),
        atol=1e-9,
    )
