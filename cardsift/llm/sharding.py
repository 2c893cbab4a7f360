"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

Differencing is sequential, so each task runs it on one bucket of groups. A bucket can't balance a group
that is large relative to the bucket's total. These heavy groups are assigned first, using the same method,
and every bucket starts with its share of their loads as an additional partial partition.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.joins import join_lookup
from cardsift.operators.ranking import with_position_in_group
from cardsift.runtime import materialize

GROUPS_PER_TASK = 20_000

# A group is heavy if fewer than this many groups of its size would fill one shard's share of a bucket.
_LIGHT_GROUPS_PER_SHARD = 4
_MIN_GROUPS_PER_SHARD = 32


def largest_differencing(
    sizes: Sequence[int], initial_loads: Sequence[int]
) -> np.ndarray:
    """Return the shard index of each item, given shards that already hold ``initial_loads``.

    Each item starts as its own partial partition. The two partitions with the largest spread are merged,
    pairing the largest subset of one with the smallest of the other, until a single partition remains.
    """
    n_shards = len(initial_loads)
    # A subset's id is its lowest member index. Shards take the first indices, followed by the items.
    parents = list(range(n_shards + len(sizes)))

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        subsets.sort()
        min_load = subsets[0][0] if len(subsets) == n_shards else 0
        return min_load - subsets[-1][0], subsets

    heap = [
        make_heap_entry([(size, subset_id)])
        for subset_id, size in enumerate(sizes, n_shards)
    ]
    heap.append(
        make_heap_entry([(load, shard) for shard, load in enumerate(initial_loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[1], heap[0][1]
        # Empty subsets aren't stored, so only the smallest stored subsets on each side need to be paired.
        n_pairs = max(len(first) + len(second) - n_shards, 0)
        merged = first[n_pairs:] + second[n_pairs:]
        for (load, subset_id), (other_load, other_id) in zip(
            first[:n_pairs], reversed(second[:n_pairs])
        ):
            parents[max(subset_id, other_id)] = min(subset_id, other_id)
            merged.append((load + other_load, min(subset_id, other_id)))
        heapq.heapreplace(heap, make_heap_entry(merged))
    for subset_id, parent in enumerate(parents):
        parents[subset_id] = parents[parent]
    return np.array(parents[n_shards:], np.int32)


def _balance_buckets(
    groups: DataFrame, n_buckets: int, loads: Sequence[int]
) -> DataFrame:
    def balance_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("group_key")
        bucket = table["bucket"][0].as_py()
        # Rotate the shard order per bucket so that ties don't all go to the same shard.
        rotation = np.roll(np.arange(len(loads), dtype=np.int32), bucket)
        initial_loads = [(loads[shard] + bucket) // n_buckets for shard in rotation]
        shards = rotation[
            largest_differencing(table["load"].to_pylist(), initial_loads)
        ]
        return table.select(["group_key", "load"]).append_column(
            "shard", pa.array(shards)
        )

    buckets = groups.withColumn(
        "bucket", F.pmod(F.xxhash64("group_key"), F.lit(n_buckets))
    ).groupBy("bucket")
    return materialize(
        buckets.applyInArrow(balance_bucket, "group_key binary, load long, shard int")
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_task: int
) -> DataFrame:
    """Assign a ``shard`` to each group. At most a quarter of the groups can be heavy, so the recursion is shallow."""
    n_groups, total_load = groups.agg(F.count("*"), F.sum("load")).first()
    n_buckets = -(-n_groups // groups_per_task)
    if n_buckets <= 1:
        return _balance_buckets(groups, 1, [0] * n_shards)
    is_heavy = F.col("load") > total_load / (
        n_buckets * n_shards * _LIGHT_GROUPS_PER_SHARD
    )
    heavy_groups = _assign_groups_to_shards(
        groups.filter(is_heavy), n_shards, groups_per_task
    )
    loads = dict(heavy_groups.groupBy("shard").sum("load").collect())
    light_groups = _balance_buckets(
        groups.filter(~is_heavy),
        n_buckets,
        [loads.get(shard, 0) for shard in range(n_shards)],
    )
    return heavy_groups.unionByName(light_groups)


def assign_shards(
    docs: DataFrame, n_shards: int, groups_per_task: int = GROUPS_PER_TASK
) -> DataFrame:
    """Build a manifest with one row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is the UTF-8 byte length of its ``text`` plus one for a separator; null text is treated as empty.
    Identical texts get adjacent slots in the same shard, even if that skews it. Slots are consecutive from 0
    within each shard. Duplicate rows and null ids each get their own slot. Groups of equal size are ordered
    by digest, so the result doesn't depend on the partitioning. The text itself is never shuffled.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_metadata = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.sha2(text_bytes, 256)).alias("group_key"),
        )
    )
    groups = materialize(
        doc_metadata.groupBy("group_key").agg(F.sum("size").alias("load"))
    )
    assignments = _assign_groups_to_shards(
        groups, n_shards, max(groups_per_task, _MIN_GROUPS_PER_SHARD * n_shards)
    )
    numbered = with_position_in_group(
        join_lookup(doc_metadata, assignments.drop("load"), ["group_key"]),
        "shard",
        ["group_key", "doc_id"],
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot")
    )
