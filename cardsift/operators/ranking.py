"""Exact distributed ranking that avoids windows which would shuffle an entire class into one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.validity import IS_LABELLED
from cardsift.runtime import materialize
from cardsift.schema import LABEL

MAX_SINGLE_TASK_ROWS = 10_000

# monotonically_increasing_id() puts the per-partition row number in the low 33 bits and the partition ID in the rest.
_PARTITION = "shiftright(_serial, 33) AS _partition"

# Each search pass splits the key range containing the target position into at most 2**12 + 1 bins.
_BITS_PER_PASS = 12


def with_position(
    df: DataFrame, order_by: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Materialize the rows and add a zero-based ``position``. ``order_by`` must not tie distinct rows.

    If ``n_rows`` is known to be small, the rows are numbered in a single task, which saves several short jobs.
    """
    if n_rows is not None and n_rows <= MAX_SINGLE_TASK_ROWS:
        return materialize(
            df.selectExpr(
                "*",
                f"row_number() OVER (ORDER BY {', '.join(order_by)}) - 1L AS position",
            )
        )
    return _assign_row_numbers(df, df.columns, [], order_by).drop("_size")


def with_position_in_group(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Materialize the rows and add a zero-based ``position`` within a non-null, low-cardinality ``group_col``."""
    return _assign_row_numbers(df, df.columns, [group_col], order_by).drop("_size")


def rank_within_class(
    df: DataFrame, order_by: Sequence[str], key: str = "row_idx"
) -> DataFrame:
    """Return the key, label, one-based ``class_rank`` and ``class_size`` of each labelled row."""
    numbered = _assign_row_numbers(
        df.filter(IS_LABELLED), [key, LABEL], [LABEL], order_by
    )
    return numbered.selectExpr(
        key, LABEL, "position + 1 AS class_rank", "_size AS class_size"
    )


def _assign_row_numbers(
    df: DataFrame, keep_cols: list[str], group_cols: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Number rows by sorting into range partitions and offsetting each partition by the preceding row count.

    Partition boundaries are sampled from the full sort key, so partitions stay balanced under skew. The
    sorted rows are materialized before counting, because sorting again could produce different boundaries.
    """
    sorted_df = df.orderBy(*map(F.expr, (*group_cols, *order_by)))
    row_id_expr = "monotonically_increasing_id() AS _serial"
    materialized = materialize(
        sorted_df.selectExpr(*keep_cols, row_id_expr)
    ).selectExpr("*", _PARTITION)
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    # At most one row per shuffle partition and class, regardless of input size.
    offsets = (
        materialized.groupBy(*group_cols, "_partition")
        .agg(F.expr("count(*) AS n"), F.expr("min(_serial) AS first_serial"))
        .selectExpr(
            *group_cols,
            "_partition",
            f"sum(n) OVER ({partition_clause} ORDER BY _partition) - n - first_serial AS _shift",
            f"sum(n) OVER ({partition_clause}) AS _size",
        )
    )
    with_offsets = materialized.join(F.broadcast(offsets), [*group_cols, "_partition"])
    return with_offsets.selectExpr(*keep_cols, "_serial + _shift AS position", "_size")


class KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high`` within one class, and its row count."""

    label: int
    low: int
    high: int
    n_rows: int


def compute_class_key_ranges(df: DataFrame, key: str) -> dict[int, KeyRange]:
    """Compute the min key, max key and row count of each class present."""
    class_stats = (
        df.filter(IS_LABELLED)
        .groupBy(LABEL)
        .agg(*map(F.expr, (f"min({key})", f"max({key})", "count(*)")))
    )
    return {row[LABEL]: KeyRange(*row) for row in sorted(class_stats.collect())}


def find_keys_at_positions(
    df: DataFrame,
    key: str,
    class_ranges: Mapping[int, KeyRange],
    positions: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], int]:
    """Find the bigint key at each ``(label, position)``, as if each class were sorted by that key.

    Instead of sorting, each pass builds a histogram and narrows the search to the bin containing
    the position. A trillion rows take about four scans, and no input rows are shuffled.
    """
    pending = {
        (label, position): (class_ranges[label], position)
        for label, position in positions
    }
    found_keys = {}
    while True:
        for target, (key_range, offset) in pending.items():
            if offset in (0, key_range.n_rows - 1) or key_range.low == key_range.high:
                found_keys[target] = key_range.low if offset == 0 else key_range.high
        pending = {
            target: search
            for target, search in pending.items()
            if target not in found_keys
        }
        if not pending:
            return found_keys
        histograms = _compute_histograms(
            df, key, sorted({key_range for key_range, _ in pending.values()})
        )
        pending = {
            target: _find_bin(histograms[key_range], offset)
            for target, (key_range, offset) in pending.items()
        }


def _compute_histograms(
    df: DataFrame, key: str, key_ranges: list[KeyRange]
) -> dict[KeyRange, list[KeyRange]]:
    def build_bin_expr(key_range: KeyRange) -> str:
        shift = max(0, (key_range.high - key_range.low).bit_length() - _BITS_PER_PASS)
        is_in_range = f"{LABEL} = {key_range.label} AND key BETWEEN {key_range.low}L AND {key_range.high}L"
        return f"if({is_in_range}, shiftright(key, {shift}), NULL)"

    bin_counts = (
        df.selectExpr(LABEL, f"{key} AS key")
        .selectExpr(
            "key",
            f"posexplode(array({', '.join(map(build_bin_expr, key_ranges))})) AS (span_no, bin)",
        )
        .filter("bin IS NOT NULL")
        .groupBy("span_no", "bin")
        .agg(*map(F.expr, ("min(key)", "max(key)", "count(*)")))
    )
    histograms = {key_range: [] for key_range in key_ranges}
    for range_idx, _, low, high, n_rows in sorted(bin_counts.collect()):
        histograms[key_ranges[range_idx]].append(
            KeyRange(key_ranges[range_idx].label, low, high, n_rows)
        )
    return histograms


def _find_bin(bins: list[KeyRange], offset: int) -> tuple[KeyRange, int]:
    for key_range in bins:
        if offset < key_range.n_rows:
            return key_range, offset
        offset -= key_range.n_rows
    raise ValueError("The position lies beyond the end of its class")
