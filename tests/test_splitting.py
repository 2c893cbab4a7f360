"""Tests for row positions, dataset splits and cross-validation folds."""

import random

import pytest

from cardsift.operators.ranking import (
    compute_class_key_ranges,
    rank_within_class,
    find_keys_at_positions,
    with_position,
)
from cardsift.queries.sampling import train_val_test_split
from cardsift.runtime import create_local_dataframe
from cardsift.schema import BIGINT, INT, struct
from tests.support import settings

KEY_LABEL_SCHEMA = struct(row_idx=BIGINT, is_fraud=INT)


def create_key_label_df(spark, keys_by_label):
    rows = [
        {"row_idx": key, "is_fraud": label}
        for label, keys in keys_by_label.items()
        for key in keys
    ]
    return create_local_dataframe(spark, rows, KEY_LABEL_SCHEMA)


def test_positions_across_range_partitions_match_row_number_window(spark):
    df = spark.range(5000).selectExpr(
        "id", "int(id % 7 = 0) AS is_fraud", "if(id % 3 = 0, 0, hash(id)) AS skewed"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        positions_df = with_position(df, ["skewed", "id"]).select("id", "position")
        ranked_df = rank_within_class(df, ["skewed", "id"], key="id").join(
            positions_df, "id"
        )
    expected_df = df.selectExpr(
        "id",
        "is_fraud",
        "row_number() OVER (PARTITION BY is_fraud ORDER BY skewed, id)",
        "count(*) OVER (PARTITION BY is_fraud)",
        "row_number() OVER (ORDER BY skewed, id) - 1",
    )
    assert sorted(ranked_df.collect()) == sorted(expected_df.collect())


def test_find_keys_at_positions_handles_clustered_and_extreme_keys(spark):
    rng = random.Random(3)
    keys_by_label = {
        0: sorted(
            {
                -(2**63),
                2**63 - 1,
                *range(10**6, 10**6 + 9000),
                *(2**power for power in range(21, 63)),
            }
        ),
        1: sorted(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    }
    positions = [
        (0, 0),
        (0, 1),
        (0, 4567),
        (0, 9020),
        (0, len(keys_by_label[0]) - 1),
        (1, 1),
        (1, 250),
    ]
    df = create_key_label_df(spark, keys_by_label)
    actual = find_keys_at_positions(
        df, "row_idx", compute_class_key_ranges(df, "row_idx"), positions
    )
    assert actual == {
        (label, position): keys_by_label[label][position]
        for label, position in positions
    }
