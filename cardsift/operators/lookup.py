"""Joins against lookup tables that are usually small but unbounded. Their size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.schema import STRING

BROADCAST_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 32


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame of scalar columns in Spark's row format. The input should be cheap to scan."""
    length_exprs = [
        f"coalesce(octet_length({field.name}), 0)"
        for field in df.schema
        if field.dataType == STRING
    ]
    row_size_expr = " + ".join([f"{8 + 8 * len(df.columns)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Otherwise the join shuffles, which is fine for unique keys."""
    return F.broadcast(df) if size_in_bytes(df) <= BROADCAST_BYTES else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a lookup table with one row per key to a DataFrame whose join keys may be skewed.

    A small lookup table is broadcast to avoid a shuffle. Otherwise the join keys are salted, and
    each lookup row is replicated across all salt buckets.
    """
    if size_in_bytes(lookup) <= broadcast_bytes:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    salted = df.selectExpr(
        "*", f"pmod(spark_partition_id(), {NUM_SALT_BUCKETS}) AS lane"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS lane"
    )
    return salted.join(replicated_lookup, [*join_keys, "lane"], how).drop("lane")
