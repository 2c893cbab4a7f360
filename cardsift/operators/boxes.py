"""Box plot statistics for the transaction amount.

Spark's exact ``percentile`` holds all values of a group in one task's memory. To avoid that, this
module counts rows per distinct amount, sums the counts into narrow buckets, and sorts only the few
buckets that contain a quartile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.values import is_finite
from cardsift.operators.lookup import join_lookup
from cardsift.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Amounts this close to an IQR fence count as inliers, so floating-point error in a quartile can't flip the result.
FENCE_TOLERANCE = 1e-9
# The relative rank error of the approximate quartiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Log-scale buckets are about 0.1% wide and increase monotonically with the amount.
_LOG_BUCKET = "floor(signum(amt) * log1p(abs(amt)) * 1024) AS band"
_OUTLIER_SIDE = f"""CASE WHEN amt < q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) - {FENCE_TOLERANCE}D THEN 'low'
                 WHEN amt > q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE}D THEN 'high' END AS side"""


def compute_box_statistics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact row count, linearly interpolated quartiles, whiskers and outlier count per group."""
    amount_counts = _count_by_amount(df, group_cols)
    classified = amount_counts.join(
        _compute_quartiles(amount_counts, group_cols), list(group_cols)
    ).selectExpr("*", _OUTLIER_SIDE)
    grouped = classified.groupBy(*group_cols, "n_rows", *QUARTILES)
    return grouped.agg(
        F.expr("least(q1, min(amt) FILTER (WHERE side IS NULL)) AS whisker_low"),
        F.expr("greatest(q3, max(amt) FILTER (WHERE side IS NULL)) AS whisker_high"),
        F.expr("sum(if(side IS NULL, 0, n)) AS n_outliers"),
    )


def find_outliers(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's IQR fences, with ``side`` set to low or high."""
    quartiles = materialize(
        _compute_quartiles(_count_by_amount(df, group_cols), group_cols).selectExpr(
            *group_cols, "q1", "q3"
        )
    )
    return (
        join_lookup(_filter_valid_rows(df, group_cols), quartiles, group_cols)
        .selectExpr(*df.columns, _OUTLIER_SIDE)
        .filter("side IS NOT NULL")
    )


def compute_approx_box_statistics(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact count, min and max, and its quartiles from a mergeable sketch, in one pass."""
    percentiles = ", ".join(f"{quantile}D" for quantile in QUARTILES.values())
    stats = (
        _filter_valid_rows(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(amt) AS min_amt"),
            F.expr(
                f"approx_percentile(amt, array({percentiles}), {SKETCH_ACCURACY}) AS quartiles"
            ),
            F.expr("max(amt) AS max_amt"),
        )
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return stats.selectExpr(
        *group_cols, "n_rows", "min_amt", *quartile_exprs, "max_amt"
    )


def _filter_valid_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.filter(
        " AND ".join(
            [is_finite("amt"), *(f"{name} IS NOT NULL" for name in group_cols)]
        )
    )


def _count_by_amount(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return materialize(
        _filter_valid_rows(df, group_cols)
        .groupBy(*group_cols, "amt")
        .agg(F.expr("count(*) AS n"))
    )


def _compute_quartiles(
    amount_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and quartiles per group. ``start`` is the position of a bucket's or amount's first row."""
    partition_by = ", ".join(group_cols)
    positions = {
        name: f"((n_rows - 1) * {quantile}D)" for name, quantile in QUARTILES.items()
    }
    bucketed = amount_counts.selectExpr("*", _LOG_BUCKET)
    quartile_buckets = (
        bucketed.groupBy(*group_cols, "band")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {partition_by} ORDER BY band) - n AS band_start",
            f"sum(n) OVER (PARTITION BY {partition_by}) AS n_rows",
        )
        .filter(
            " OR ".join(
                f"(band_start <= ceil({pos}) AND floor({pos}) < band_start + n)"
                for pos in positions.values()
            )
        )
        .drop("n")
    )
    ranked = bucketed.join(quartile_buckets, [*group_cols, "band"]).selectExpr(
        "*",
        f"band_start + sum(n) OVER (PARTITION BY {partition_by}, band ORDER BY amt) - n AS start",
    )

    def build_interpolation_expr(pos: str) -> str:
        lower, upper = (
            f"min(amt) FILTER (WHERE {round_fn}({pos}) < start + n)"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({pos} - floor({pos}))"

    quartile_exprs = [
        F.expr(f"{build_interpolation_expr(pos)} AS {name}")
        for name, pos in positions.items()
    ]
    return ranked.groupBy(*group_cols, "n_rows").agg(*quartile_exprs)
