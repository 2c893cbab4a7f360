"""Evaluation reports on scored rows, whose ``probability`` and ``predicted`` are both null if unscorable.

Every report is built on counts that are pre-aggregated map-side, so skewed cards or categories add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.encoding import predicted_label
from cardsift.functions.validity import IS_LABELLED
from cardsift.functions.values import format_percent, safe_divide, utc_day
from cardsift.schema import LABEL

# Fraud is the positive class. Each outcome maps to an (actual, predicted) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
OUTCOME_CONDITIONS = {
    name: f"{LABEL} = {actual} AND predicted = {predicted}"
    for name, (actual, predicted) in OUTCOMES.items()
}
OUTCOME_COUNTS = tuple(
    f"count_if({condition}) AS {name}" for name, condition in OUTCOME_CONDITIONS.items()
)
METRICS = (
    f"{safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
    f"{safe_divide('tp', 'tp + fn')} AS recall",
    f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1",
)
IS_EVALUATED = f"({IS_LABELLED} AND predicted IS NOT NULL)"

TRAILING_DAYS = 7


def metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), agg_exprs: Sequence[str] = ()
) -> DataFrame:
    """Compute the given aggregates, confusion matrix counts, accuracy, recall and F1 per group."""
    return (
        scored.groupBy(*group_cols)
        .agg(*map(F.expr, (*agg_exprs, *OUTCOME_COUNTS)))
        .selectExpr("*", *METRICS)
    )


def format_metrics(scored: DataFrame) -> DataFrame:
    """Return one row each for accuracy, recall and F1, with ``value`` also formatted to four decimal places."""
    unpivoted = metrics(scored).selectExpr(
        "stack(3, 'accuracy', accuracy, 'recall', recall, 'f1', f1) AS (metric, value)"
    )
    return unpivoted.selectExpr("*", "format_number(value, 4) AS value_text")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return ``n_rows`` for all four combinations of ``actual`` and ``predicted``, including zero counts."""
    cells = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return scored.selectExpr(*OUTCOME_COUNTS).selectExpr(
        f"stack(4, {cells}) AS (actual, predicted, n_rows)"
    )


def compute_label_distribution(scored: DataFrame) -> DataFrame:
    """Compute each predicted label's row count and its share, as a fraction and as a formatted percentage."""
    return (
        scored.selectExpr(
            "count_if(predicted = 1) AS n_flagged", "count(predicted) AS n_scored"
        )
        .selectExpr(
            "stack(2, 1, n_flagged, 0, n_scored - n_flagged) AS (predicted, n_rows)",
            "n_scored",
        )
        .filter("n_rows > 0")
        .selectExpr(
            f"{predicted_label()} AS predicted_label",
            "n_rows",
            "n_rows / n_scored AS share",
            f"{format_percent('n_rows', 'n_scored')} AS share_text",
        )
    )


def fraud_by_category(scored: DataFrame) -> DataFrame:
    """Count predicted frauds per category and rank the categories. Ties share a ``count_rank``.

    Categories are free text, so their cardinality is unbounded. The window ranks the distinct
    counts instead, of which there are at most sqrt(2n) for n rows.
    """
    flagged = scored.filter("predicted = 1 AND category IS NOT NULL")
    counts = flagged.groupBy("category").agg(F.expr("count(*) AS n_fraud"))
    ranks = (
        counts.groupBy("n_fraud")
        .agg(F.expr("count(*) AS n_tied"))
        .selectExpr(
            "n_fraud",
            "int(sum(n_tied) OVER (ORDER BY n_fraud DESC) - n_tied + 1) AS count_rank",
        )
    )
    return counts.join(ranks, "n_fraud").selectExpr("category", "n_fraud", "count_rank")


def compute_metrics_by_card(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix counts, recall, and caught and missed fraud amounts per card."""
    outcome_by_col = {"caught_amt": "tp", "missed_amt": "fn"}
    sum_exprs = [
        f"sum(if({OUTCOME_CONDITIONS[outcome]}, amt, 0D)) AS {name}"
        for name, outcome in outcome_by_col.items()
    ]
    return metrics(scored, ["cc_num"], sum_exprs).selectExpr(
        "cc_num", *OUTCOMES, "recall", *outcome_by_col
    )


def compute_metrics_by_day(scored: DataFrame) -> DataFrame:
    """Compute metrics per ``txn_day``, with ``recall_7d`` over that day and the preceding six calendar days."""
    dated = scored.selectExpr(f"{utc_day()} AS txn_day", LABEL, "predicted").filter(
        "txn_day IS NOT NULL"
    )
    # The unpartitioned window processes only one row per calendar day, regardless of transaction volume.
    rolling_window = (
        f"OVER (ORDER BY unix_date(txn_day) RANGE {TRAILING_DAYS - 1} PRECEDING)"
    )
    rolling_recall = safe_divide(
        f"sum(tp) {rolling_window}", f"sum(tp + fn) {rolling_window}"
    )
    return metrics(dated, ["txn_day"]).selectExpr("*", f"{rolling_recall} AS recall_7d")


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute metrics at each ``cutoff_percent`` from 1 to 99, flagging rows with a probability above the cutoff.

    Each row is counted once, under the highest cutoff it exceeds. Cumulative sums then give the totals.
    """
    # Compare against the nearest cutoff directly, because probability * 100 has floating-point error.
    nearest_cutoff = "int(probability * 100 + 0.5D)"
    bucketed = scored.filter(IS_LABELLED).selectExpr(
        f"{nearest_cutoff} - int(probability <= {nearest_cutoff} / 100D) AS cutoff_percent",
        LABEL,
    )
    all_cutoffs = scored.sparkSession.range(1, 100, numPartitions=1).selectExpr(
        "int(id) AS cutoff_percent"
    )
    cumulative_window = "OVER (ORDER BY cutoff_percent DESC)"
    return (
        bucketed.unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff_percent")
        .agg(
            F.expr(f"count_if({LABEL} = 1) AS n_fraud"),
            F.expr(f"count_if({LABEL} = 0) AS n_honest"),
        )
        .filter("cutoff_percent IS NOT NULL")
        .selectExpr(
            "cutoff_percent",
            f"sum(n_fraud) {cumulative_window} AS tp",
            f"sum(n_honest) {cumulative_window} AS fp",
            f"sum(n_fraud) OVER () - sum(n_fraud) {cumulative_window} AS fn",
            f"sum(n_honest) OVER () - sum(n_honest) {cumulative_window} AS tn",
        )
        .filter("cutoff_percent BETWEEN 1 AND 99")
        .selectExpr("*", *METRICS)
    )
