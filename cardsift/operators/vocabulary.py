"""The category vocabulary fitted during training. It is kept as a DataFrame, so it scales to any cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.encoding import indicator
from cardsift.functions.validity import is_sound
from cardsift.operators.lookup import join_lookup
from cardsift.operators.ranking import with_position
from cardsift.schema import INDICATOR_PREFIX


def fit_vocabulary(transactions: DataFrame) -> DataFrame:
    """Return each non-null category with its position in code point order, indicator column name and row count."""
    counts = (
        transactions.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.expr("count(*) AS n_rows"))
    )
    return with_position(counts, ["category"]).selectExpr(
        "category",
        "int(position) AS position",
        f"concat('{INDICATOR_PREFIX}', category) AS column_name",
        "n_rows",
        f"{is_sound('category')} AS is_known",
    )


def one_hot_encode(transactions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``indicators``, a one-hot array over the vocabulary, and the ``column_name`` of its active entry.

    Null and out-of-vocabulary categories are encoded as all zeros.
    """
    vocab_size = vocabulary.count()
    positions = vocabulary.selectExpr("category", "position", "column_name")
    indexed = join_lookup(transactions, positions, ["category"], "left")
    one_hot_expr = f"concat(array_repeat(0, position), array(1), array_repeat(0, {vocab_size - 1} - position))"
    return indexed.selectExpr(
        *transactions.columns,
        f"if(position IS NULL, array_repeat(0, {vocab_size}), {one_hot_expr}) AS indicators",
        "column_name",
    )


def one_hot_encode_columns(transactions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``category`` with one 0/1 column per vocabulary value, so that all splits have the same schema.

    The schema grows with the vocabulary. For more than a few thousand values, prefer `one_hot_encode`.
    """
    vocab_rows = vocabulary.orderBy("position").collect()
    indicators = [
        F.expr(indicator("category", row.category)).alias(row.column_name)
        for row in vocab_rows
    ]
    return transactions.select("*", *indicators).drop("category")


def find_encoding_mismatches(
    training_df: DataFrame, serving_df: DataFrame
) -> DataFrame:
    """Find gender and category values in the serving data that training and serving would encode differently.

    The inputs are unioned and aggregated by value to avoid a join on skewed keys.
    """
    serving_values = serving_df.selectExpr(
        "stack(2, 'gender', gender, 'category', category) AS (column_name, raw_value)",
        "true AS is_new",
    )
    training_values = training_df.selectExpr(
        "'category' AS column_name", "category AS raw_value", "false AS is_new"
    )
    value_counts = (
        serving_values.unionByName(training_values)
        .groupBy("column_name", "raw_value")
        .agg(
            F.expr("count_if(is_new) AS n_rows"),
            F.expr("bool_or(NOT is_new) AS is_trained"),
        )
        .selectExpr("*", "raw_value AS gender", "raw_value AS category")
    )
    mismatch_expr = f"""CASE WHEN column_name = 'gender' THEN if({is_sound('gender')}, NULL, 'null_in_training')
                   WHEN raw_value IS NULL THEN NULL
                   WHEN {is_sound('category')} THEN if(is_trained, NULL, 'serving_only')
                   ELSE if(is_trained, 'training_only', 'unseen') END"""
    mismatches = value_counts.selectExpr(
        "column_name", "raw_value", f"{mismatch_expr} AS gap", "n_rows"
    )
    return mismatches.filter("gap IS NOT NULL AND n_rows > 0")
