"""Data quality queries: deduplication, validation and profiling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import dedup, profiling
from cardsift.operators.vocabulary import find_encoding_mismatches
from cardsift.plans.inference import write_checked_requests
from cardsift.runtime import new_scratch_folder
from cardsift.schema import INPUTS, LABEL
from cardsift.sources.payloads import parse_payloads
from cardsift.sources.tables import read_table


def dedup_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the training export."""
    return dedup.drop_duplicate_rows(read_table(spark, data_dir, "card_txns"))


def dedup_ignoring_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training export, including rows re-exported under a new row number."""
    return dedup.drop_reexports(read_table(spark, data_dir, "card_txns"))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in each export after each type of deduplication."""
    return _report_per_export(spark, data_dir, dedup.count_repeats)


def training_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and invalid values for each model input and the label in both exports."""
    return _report_per_export(
        spark,
        data_dir,
        lambda df: profiling.profile_inputs(
            dedup.deduplicate_by_key(df, *INPUTS, LABEL)
        ),
    )


def unusable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows rejected by data preparation, each with the columns that need fixing upstream."""
    inputs_df = read_table(spark, data_dir, "card_txns").selectExpr(
        "row_idx", "trans_num", *INPUTS, LABEL
    )
    return profiling.find_unusable_rows(inputs_df).selectExpr(
        "row_idx", "trans_num", "unusable_columns"
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance in the training export."""
    return profiling.count_classes(
        dedup.deduplicate_by_key(read_table(spark, data_dir, "card_txns"), LABEL)
    )


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per month, with approximate distinct counts of transactions, cards and merchants."""
    return profiling.profile_by_month(read_table(spark, data_dir, "card_txns"))


def processed_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, class balance and data quality issues for each split in the processed zone."""
    return profiling.audit_splits(read_table(spark, data_dir, "feature_rows"))


def train_serve_encoding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gender and category values in the holdout export that training and serving encode differently."""
    holdout_df = dedup.deduplicate_by_key(
        read_table(spark, data_dir, "holdout_txns"), "gender", "category"
    )
    return find_encoding_mismatches(
        read_table(spark, data_dir, "card_txns"), holdout_df
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each scoring request against the input form's constraints and list its invalid fields."""
    validated_df = write_checked_requests(
        read_table(spark, data_dir, "score_requests"),
        out or new_scratch_folder(spark, "checked"),
    )
    return validated_df.selectExpr("request_id", "violations", "is_valid")


def payload_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns in client payloads with the model's input signature."""
    return profiling.check_signature(
        parse_payloads(read_table(spark, data_dir, "serving_payloads"))
    )


def _report_per_export(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    training_report_df, holdout_report_df = (
        report(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS source_name", "*"
        )
        for name in ("card_txns", "holdout_txns")
    )
    return training_report_df.unionByName(holdout_report_df)
