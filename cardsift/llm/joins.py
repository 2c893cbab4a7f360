"""Join helpers that handle key skew and minimize the amount of text shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.runtime import materialize

BROADCAST_BYTES = 16 * 2**20
_ID_ROW_BYTES = 16

# Size of the single-hash Bloom filter. At 64 bits per row, its broadcast is at most 12 MB for any number of ids.
SIEVE_BITS = 2**25

# Only the most frequent keys are salted. Any other key accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
HOT_ROWS = 250


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether a DataFrame of scalar columns fits the broadcast limit in Spark's row format. Triggers a scan."""
    row_bytes = F.lit(8 + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise joins shuffle, which is fine for unique keys."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread their rows across all partitions.

    Only the lookup rows for hot keys are replicated. Detecting them takes one scan of the key columns of ``df``.
    """
    spark, keys = df.sparkSession, list(on)
    frequent_keys = df.groupBy(*keys).count().filter(F.col("count") > HOT_ROWS)
    hot_key_hashes = (
        frequent_keys.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(F.xxhash64(*keys))
        .collect()
    )
    if not hot_key_hashes:
        return df.join(lookup, keys, how)
    is_hot = F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{row[0]}L' for row in hot_key_hashes)})"
    )
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(n_salts))
    salted_lookup = lookup.filter(is_hot).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    hot_joined = (
        df.filter(is_hot)
        .withColumn("_lane", salt)
        .join(salted_lookup, [*keys, "_lane"], how)
        .drop("_lane")
    )
    return df.filter(~is_hot).join(lookup, keys, how).unionByName(hot_joined)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table to ``df``, using a broadcast join if it is small or a salted join if not."""
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how)


def _prefilter_by_ids(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with a Bloom filter, without shuffling it."""

    def get_word_and_mask(source: DataFrame) -> tuple[Column, Column]:
        bit_index = F.pmod(
            F.xxhash64(source[key].cast("long")), F.lit(SIEVE_BITS)
        ).cast("int")
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index % 64
        )

    word, mask = get_word_and_mask(ids)
    bloom_filter = F.broadcast(
        materialize(ids.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")))
    )
    word, mask = get_word_and_mask(df)
    is_set = (bloom_filter["word"] == word) & (
        bloom_filter["bits"].bitwiseAND(mask) != 0
    )
    return df.join(bloom_filter, is_set, "left_semi"), df.join(
        bloom_filter, is_set, "left_anti"
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``ids``: broadcast if small, else apply a Bloom prefilter unless it would saturate."""
    (key,), n_ids = ids.columns, ids.count()
    if n_ids * _ID_ROW_BYTES <= BROADCAST_BYTES:
        return df.join(F.broadcast(ids), df[key] == ids[key], how)
    if n_ids > SIEVE_BITS:
        return df.join(ids, df[key] == ids[key], how)
    candidates, non_matches = _prefilter_by_ids(df, ids, key)
    joined = candidates.join(ids, candidates[key] == ids[key], how)
    return joined.union(non_matches) if how == "left_anti" else joined


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose integer id is in ``ids``, a materialized table whose only column is the join key."""
    return _filter_by_ids(df, ids, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_ids` excludes, including all rows with a null id."""
    return _filter_by_ids(df, ids, "left_anti")
