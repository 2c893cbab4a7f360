"""Data profiling and quality checks to run before training or scoring. Each is a single aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.validity import (
    HAS_ALL_FEATURES,
    IS_TRAINABLE,
    REQUIRED_TRAINING_COLUMNS,
    failing_columns,
    is_sound,
    is_within_form_limits,
)
from cardsift.functions.values import finite_or_null, text, texts, utc_month
from cardsift.operators.dedup import drop_duplicate_rows
from cardsift.runtime import materialize
from cardsift.schema import FEATURE_TYPES, FEATURES, INDICATORS, INPUTS, LABEL, NUMERICS

CLASS_COUNT_EXPRS = (
    f"count_if({LABEL} = 0) AS n_honest",
    f"count_if({LABEL} = 1) AS n_fraud",
)

# A sketch retains 2**14 hashes: it is exact up to that many distinct values, with about 0.8% error above that.
SKETCH_BITS = 14


def with_violations(requests: DataFrame) -> DataFrame:
    """Add ``violations``, which lists the inputs outside the form's limits, and an ``is_valid`` flag."""
    validated = requests.selectExpr(
        "*", f"{failing_columns(INPUTS, is_within_form_limits)} AS violations"
    )
    return validated.selectExpr("*", "size(violations) = 0 AS is_valid")


def find_unusable_rows(transactions: DataFrame) -> DataFrame:
    """Return distinct transactions that are invalid for training, with the failing columns in ``unusable_columns``."""
    unusable = drop_duplicate_rows(transactions.filter(f"NOT {IS_TRAINABLE}"))
    return unusable.selectExpr(
        "*",
        f"{failing_columns(REQUIRED_TRAINING_COLUMNS, is_sound)} AS unusable_columns",
    )


def count_classes(df: DataFrame) -> DataFrame:
    """Return the row count and share of each class present, and the number of rows needed to balance it."""
    return (
        df.selectExpr(*CLASS_COUNT_EXPRS)
        .selectExpr("*", f"stack(2, 0, n_honest, 1, n_fraud) AS ({LABEL}, n_rows)")
        .filter("n_rows > 0")
        .selectExpr(
            LABEL,
            "n_rows",
            "n_rows / (n_honest + n_fraud) AS share",
            "greatest(n_honest, n_fraud) - n_rows AS n_to_add",
        )
    )


def profile_inputs(transactions: DataFrame) -> DataFrame:
    """Count null and invalid values in each model input and the label, with the finite min and max of numerics."""

    def build_summary_expr(name: str) -> str:
        numeric_expr = finite_or_null(name) if name in NUMERICS else "double(NULL)"
        return (
            f"named_struct('column_name', {text(name)}, 'n_rows', count(*), 'n_null', count(*) - count({name}), "
            f"'n_invalid', count({name}) - count_if({is_sound(name)}), "
            f"'min_value', min({numeric_expr}), 'max_value', max({numeric_expr}))"
        )

    summary_exprs = ", ".join(map(build_summary_expr, (*INPUTS, LABEL)))
    return transactions.selectExpr(f"array({summary_exprs}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def profile_by_month(transactions: DataFrame) -> DataFrame:
    """Compute exact row and fraud counts and approximate distinct transactions, cards and merchants per month.

    Theta sketches retain the smallest hashes seen, so row order and duplicates don't affect the estimates.
    """
    source_cols = {
        "approx_transactions": "trans_num",
        "approx_cards": "cc_num",
        "approx_merchants": "merchant",
    }
    # Sketches ignore empty strings, so hash the values first to include them.
    estimate_exprs = [
        f"theta_sketch_estimate(theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})) AS {name}"
        for name, column in source_cols.items()
    ]
    by_month = transactions.groupBy(F.expr(f"{utc_month()} AS month_start"))
    return by_month.agg(
        *map(
            F.expr,
            (
                "count(*) AS n_rows",
                f"count_if({LABEL} = 1) AS n_fraud",
                *estimate_exprs,
            ),
        )
    )


def audit_splits(features_df: DataFrame) -> DataFrame:
    """Report the size, share, incomplete and uncategorized row counts, and amount statistics per split and label."""
    has_no_category = " AND ".join(f"{name} = 0" for name in INDICATORS)
    stats = features_df.groupBy("split_name", LABEL).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if(NOT {HAS_ALL_FEATURES}) AS n_incomplete"),
        F.expr(f"count_if({has_no_category}) AS n_no_category"),
        F.expr(f"avg({finite_or_null('amt')}) AS amt_mean"),
        F.expr(f"stddev_pop({finite_or_null('amt')}) AS amt_deviation"),
    )
    share_expr = "n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share_of_split"
    return stats.selectExpr(*stats.columns[:3], share_expr, *stats.columns[3:])


def check_signature(parsed_payloads: DataFrame) -> DataFrame:
    """Count well-formed payloads with and without each feature or extra column, and its null and fractional values."""
    cell_counts_expr = """named_struct(
        'column_name', name, 'n_with', 1,
        'n_null_cells', size(filter(cells, row -> row[place] IS NULL)),
        'n_fraction_cells', size(filter(cells, row -> row[place] != rint(row[place]))))"""
    # Emit one extra row with a null column name per payload, to count the payloads without parsing them again.
    observed = parsed_payloads.filter("is_well_formed").selectExpr(
        f"inline(array_append(transform(names, (name, place) -> {cell_counts_expr}), NULL))"
    )
    expected = parsed_payloads.sparkSession.range(1).selectExpr(
        f"explode(array({texts(FEATURES)})) AS column_name"
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_with", "n_null_cells", "n_fraction_cells")
    ]
    column_stats = materialize(
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*map(F.expr, ("count(*) AS n_entries", *sum_exprs)))
    )
    n_payloads = sum(
        row.n_entries for row in column_stats.filter("column_name IS NULL").collect()
    )
    type_cases = " ".join(
        f"WHEN {text(name)} THEN '{dtype.simpleString()}'"
        for name, dtype in FEATURE_TYPES.items()
    )
    return (
        column_stats.filter("column_name IS NOT NULL")
        .selectExpr("*", f"CASE column_name {type_cases} END AS expected_type")
        .selectExpr(
            "column_name",
            "expected_type",
            "n_with",
            f"{n_payloads}L - n_with AS n_without",
            "n_null_cells",
            "if(expected_type = 'bigint', n_fraction_cells, 0L) AS n_fraction_cells",
        )
    )
