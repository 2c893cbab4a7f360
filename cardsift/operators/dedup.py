"""Deduplication operators. Each is an aggregation, so duplicates are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.validity import IS_TRAINABLE
from cardsift.schema import INPUTS, LABEL


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Null equals null, and NaN equals NaN."""
    return df.distinct()


def deduplicate_by_key(df: DataFrame, *columns: str, key: str = "row_idx") -> DataFrame:
    """Select the key and the given columns, then drop duplicates.

    Within one export, rows with the same row index are exact duplicates. The key therefore
    determines all the unselected columns, so they are neither read nor shuffled.
    """
    return drop_duplicate_rows(df.selectExpr(key, *columns))


def select_trainable_rows(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the row index, inputs and label of each distinct transaction that is valid for training."""
    return deduplicate_by_key(
        transactions.filter(IS_TRAINABLE), *INPUTS, LABEL, *extra_cols
    )


def drop_reexports(transactions: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``row_idx``, keeping the earliest and counting them in ``n_copies``."""
    content_cols = [name for name in transactions.columns if name != "row_idx"]
    deduplicated = transactions.groupBy(*content_cols).agg(
        F.expr("min(row_idx) AS row_idx"), F.expr("count(*) AS n_copies")
    )
    return deduplicated.selectExpr("row_idx", *content_cols, "n_copies")


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), followed by aggregates over all the key's rows."""
    value_cols = ", ".join(name for name in df.columns if name != key)
    latest_expr = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS latest"
    )
    aggregated = df.groupBy(key).agg(*map(F.expr, (latest_expr, *agg_exprs)))
    return aggregated.selectExpr(key, "latest.*", *aggregated.columns[2:])


def count_repeats(transactions: DataFrame) -> DataFrame:
    """Return a single row with the row count at each deduplication level and the conflicting transaction counts."""
    content_cols = [name for name in transactions.columns if name != "row_idx"]
    distinct_contents = drop_duplicate_rows(transactions.selectExpr(*content_cols))
    per_transaction = distinct_contents.groupBy("trans_num").agg(
        F.expr("count(*) AS n_contents"),
        F.expr(f"bool_or({LABEL} = 0) AND bool_or({LABEL} = 1) AS has_both_labels"),
    )
    # Count row indexes separately so that the wide rows are shuffled only once.
    per_row_idx = transactions.groupBy("row_idx").agg(F.expr("count(*) AS n_copies"))
    return per_transaction.unionByName(
        per_row_idx, allowMissingColumns=True
    ).selectExpr(
        "coalesce(sum(n_copies), 0) AS n_rows",
        "count(n_copies) AS n_distinct_rows",
        "coalesce(sum(n_contents), 0) AS n_distinct_contents",
        "count(n_contents) AS n_trans_nums",
        "count_if(n_contents > 1) AS n_conflicting",
        "count_if(has_both_labels) AS n_label_conflicts",
    )
