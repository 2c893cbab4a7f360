"""Projections that encode raw transactions as the 22 model features, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from cardsift.functions.encoding import (
    indicator,
    integer_feature,
    encode_serving_gender,
    encode_training_gender,
)
from cardsift.operators.scaling import Scaler
from cardsift.schema import CATEGORIES, FEATURES, INDICATORS, NUMERICS

FEATURE_VECTOR = "array(" + ", ".join(f"double({name})" for name in FEATURES) + ")"


def encode_for_training(
    transactions: DataFrame, scaler: Scaler, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and the 22 training features, dropping all other columns, including PII.

    A gender other than F or M is encoded as null.
    """
    feature_exprs = build_serving_expressions(transactions.columns, scaler)
    feature_exprs["gender"] = (
        encode_training_gender() if "gender" in transactions.columns else "bigint(NULL)"
    )
    return _project(transactions, keep_cols, feature_exprs)


def encode_for_serving(
    transactions: DataFrame, scaler: Scaler, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep_cols`` and the 22 features encoded for the served model. Integer features are never null."""
    return _project(
        transactions, keep_cols, build_serving_expressions(transactions.columns, scaler)
    )


def enforce_signature(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Conform already encoded rows to the model signature's 22 columns, types and order.

    Missing features default to 0 and extra columns are dropped. Integer features are coerced to non-null integers.
    """
    feature_exprs = _build_default_expressions()
    for name in set(df.columns) & set(FEATURES):
        feature_exprs[name] = (
            f"double({name})" if name in NUMERICS else integer_feature(name)
        )
    return _project(df, keep_cols, feature_exprs)


def build_serving_expressions(
    columns: Collection[str], scaler: Scaler
) -> dict[str, str]:
    """Build each feature's SQL expression from raw columns. A missing numeric column defaults to the training mean."""
    feature_exprs = _build_default_expressions()
    feature_exprs.update(
        {name: scaler.standardized(name) for name in NUMERICS if name in columns}
    )
    if "gender" in columns:
        feature_exprs["gender"] = encode_serving_gender()
    if "category" in columns:
        feature_exprs.update(
            {
                name: indicator("category", value)
                for name, value in zip(INDICATORS, CATEGORIES)
            }
        )
    return feature_exprs


def _build_default_expressions() -> dict[str, str]:
    return {name: "0D" if name in NUMERICS else "0L" for name in FEATURES}


def _project(
    df: DataFrame, keep_cols: Sequence[str], feature_exprs: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *keep_cols, *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
