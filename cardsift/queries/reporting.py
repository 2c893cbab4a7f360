"""Reports on the served model's performance on the holdout export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import boxes, evaluation
from cardsift.plans.inference import BOX_GROUPS, write_report
from cardsift.queries.inputs import (
    get_evaluated_holdout,
    get_scored_holdout,
    load_served_model,
)
from cardsift.runtime import new_scratch_folder
from cardsift.sources.tables import read_with_inferred_schema


def batch_inference_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the scored rows and each chart's source table, and return the summary metrics."""
    holdout_df = read_with_inferred_schema(spark, data_dir, "holdout_txns")
    return write_report(
        holdout_df,
        load_served_model(spark, data_dir),
        out or new_scratch_folder(spark, "report"),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, recall and F1 formatted for a dashboard, without writing any output."""
    return evaluation.format_metrics(get_evaluated_holdout(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class."""
    return evaluation.confusion_matrix(get_evaluated_holdout(spark, data_dir))


def predicted_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of Fraud and Not Fraud predictions."""
    return evaluation.compute_label_distribution(get_scored_holdout(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by predicted fraud count."""
    return evaluation.fraud_by_category(get_scored_holdout(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the amount per category and predicted label."""
    return boxes.compute_box_statistics(get_scored_holdout(spark, data_dir), BOX_GROUPS)


def approx_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quartiles per category and predicted label in a single pass."""
    return boxes.compute_approx_box_statistics(
        get_scored_holdout(spark, data_dir), BOX_GROUPS
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is outside the box plot whiskers for their category and predicted label."""
    scored_df = get_scored_holdout(spark, data_dir).selectExpr(
        "row_idx", "trans_num", *BOX_GROUPS, "amt"
    )
    return boxes.find_outliers(scored_df, BOX_GROUPS)


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall and F1 per category."""
    return evaluation.metrics(get_evaluated_holdout(spark, data_dir), ["category"])


def metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy, recall and F1, plus rolling 7-day recall."""
    return evaluation.compute_metrics_by_day(get_evaluated_holdout(spark, data_dir))


def metrics_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's false positives and its detected and missed fraud amounts."""
    return evaluation.compute_metrics_by_card(get_evaluated_holdout(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false positives across a range of decision thresholds."""
    return evaluation.sweep_thresholds(get_scored_holdout(spark, data_dir))
