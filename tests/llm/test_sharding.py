"""Tests for the largest differencing method and the shard manifest."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cardsift.llm.sharding import assign_shards, largest_differencing
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)


def reference_differencing_loads(sizes, n_shards):
    """Compute shard loads with the textbook Karmarkar-Karp algorithm, using dense load vectors."""
    partitions = [[0] * (n_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return partitions[0]


@pytest.mark.parametrize("n_shards", [1, 2, 3, 8])
def test_shard_loads_match_reference_implementation(n_shards):
    for sizes in ([8, 7, 6, 5, 4], random.Random(1).sample(range(1, 10**12), 60)):
        shards = largest_differencing(sizes, [0] * n_shards)
        assert sorted(
            np.bincount(shards, sizes, n_shards)
        ) == reference_differencing_loads(sizes, n_shards)


def test_balances_uneven_initial_loads():
    assert largest_differencing([5, 3, 2], [0, 10, 5]).tolist() in (
        [0, 2, 0],
        [0, 0, 2],
    )


def test_bucketing_balances_skewed_groups_regardless_of_partitioning(
    spark, either_join
):
    rng = random.Random(4)
    texts = (
        [str(i) + "é" * rng.randrange(200) for i in range(1500)]
        + ["copy" * 30] * 700
        + ["big" * 9000]
    )
    docs_df = make_documents(spark, texts)
    rows, repartitioned_rows = (
        sorted(assign_shards(docs_df.repartition(n), 4, groups_per_task=300).collect())
        for n in (1, 6)
    )
    assert (
        rows == repartitioned_rows and len({row.shard for row in rows[1500:2200]}) == 1
    )
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 4 and np.ptp(loads) <= 10


def test_manifest_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x"), (3, "x")]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_COLUMNS), "shard", "size", "position"
    )
    manifest = assign_shards(docs_df, 3).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    for shard in range(3):
        slots = sorted(row.slot for row in manifest if row.shard == shard)
        assert slots == list(range(len(slots))) != []
    assert assign_shards(make_documents(spark, []), 3).collect() == []
