"""Queries for splitting and oversampling the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.validity import IS_LABELLED
from cardsift.operators import oversampling
from cardsift.operators.dedup import (
    drop_duplicate_rows,
    deduplicate_by_key,
    select_trainable_rows,
)
from cardsift.operators.neighbours import APPROXIMATE, EXACT
from cardsift.operators.splitting import shuffle_ranks, split_rule, with_fold
from cardsift.plans.prepare import ProcessedZone, fit_and_encode
from cardsift.runtime import materialize, new_scratch_folder
from cardsift.schema import FEATURES, LABEL
from cardsift.sources.tables import publish, read_with_inferred_schema, read_table


def stratified_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled training rows within each class using a seeded shuffle that is reproducible across engines."""
    return shuffle_ranks(read_table(spark, data_dir, "card_txns"))


def train_val_test_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create a stratified 60/20/20 split of the labelled training rows and write it partitioned by split."""
    labelled_df = read_table(spark, data_dir, "card_txns").filter(IS_LABELLED)
    split_expr = split_rule(materialize(deduplicate_by_key(labelled_df, LABEL)))
    split_df = drop_duplicate_rows(labelled_df).selectExpr(
        "*", f"{split_expr} AS split_name"
    )
    published_df = publish(
        split_df,
        out or new_scratch_folder(spark, "split"),
        "transactions",
        ["split_name"],
    )
    return published_df.selectExpr("row_idx", LABEL, "split_name")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stratified cross-validation fold to each row of the processed training split."""
    train_df = read_table(spark, data_dir, "feature_rows").filter(
        "split_name = 'train'"
    )
    return with_fold(train_df.selectExpr("line_no", LABEL))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class row."""
    return _find_neighbours(spark, data_dir, EXACT)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class row by searching fewer cells."""
    return _find_neighbours(spark, data_dir, APPROXIMATE)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the trainable rows with SMOTE. Each synthetic row references its two source rows."""
    encoded_df, _, imbalance = fit_and_encode(
        materialize(select_trainable_rows(read_table(spark, data_dir, "card_txns")))
    )
    balanced_df = oversampling.balance(encoded_df, imbalance)
    return balanced_df.selectExpr(
        "row_idx", "is_synthetic", "neighbour_row_idx", "gap", LABEL, *FEATURES
    )


def prepare_training_data(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a processed zone from the training export and return its rows."""
    zone = ProcessedZone(spark, out or new_scratch_folder(spark, "processed"))
    zone.prepare(read_with_inferred_schema(spark, data_dir, "card_txns"))
    return zone.rows().selectExpr(
        "row_idx", "split_name", "is_synthetic", LABEL, *FEATURES
    )


def _find_neighbours(spark: SparkSession, data_dir: str, reach: float) -> DataFrame:
    # Skip materialization: majority-class rows are only needed once, to fit the scaler.
    encoded_df, _, imbalance = fit_and_encode(
        select_trainable_rows(read_table(spark, data_dir, "card_txns"))
    )
    return oversampling.minority_neighbours(encoded_df, imbalance, reach)
