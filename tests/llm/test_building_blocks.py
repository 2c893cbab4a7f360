"""Tests for word hashing, batch slicing, salted joins, semi and anti joins on IDs, and connected components."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cardsift.llm import joins
from cardsift.llm.batches import slice_batches
from cardsift.llm.components import connected_components
from cardsift.llm.joins import join_salted, semi_join_ids, anti_join_ids
from cardsift.llm.words import split_words
from tests.llm.corpus import find_reference_components, table
from tests.support import settings


@hypothesis_settings(deadline=None)
@given(st.lists(st.text("ab\0 \n\v\xa0é😀", max_size=40), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    result = split_words(pa.array(["not in the slice", *texts])[1:])
    words = [text.encode().split() for text in texts]
    assert result.counts.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), result.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_slice_batches_preserves_rows_and_limits_size():
    batch = pa.record_batch(
        {"text": ["x" * 400, None, "y" * 5000, "", *["z" * 400] * 9]}
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], limit=1000))
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    assert all(0 < len(batch_slice) <= 3 for batch_slice in slices)


def test_slice_batches_counts_text_size_in_list_columns():
    batch = pa.record_batch(
        {"texts": [["skipped"], ["x" * 600, None, "y" * 600], None, [], ["z"]]}
    )
    assert list(map(len, slice_batches([batch.slice(1)], limit=1000))) == [1, 3]


def test_salted_join_spreads_hot_key_across_partitions(spark, without_broadcasts):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id = 0 THEN NULL WHEN id % 3 = 0 THEN id ELSE 6 END AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "string(id) AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = (
            join_salted(df, lookup_df, ["key"], "left")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert {row[:3] for row in joined} == set(
        df.join(lookup_df, "key", "left").collect()
    ) and len(joined) == 3000
    assert len({row.task for row in joined if row.key == 6}) > 3


@pytest.mark.parametrize("sieve_bits", [4, 128])
def test_semi_and_anti_joins_are_exact_and_preserve_column_order(
    spark, either_join, monkeypatch, sieve_bits
):
    monkeypatch.setattr(joins, "SIEVE_BITS", sieve_bits)
    rows = [("a", doc_id, 0) for doc_id in (*range(-100, 100), 5, 6, None)]
    filter_ids = range(-100, 200, 5)
    docs = table(spark, rows, "word string, doc_id int, bits long")
    ids = table(spark, [(doc_id,) for doc_id in (*filter_ids, 5, None)], "doc_id long")
    assert Counter(semi_join_ids(docs, ids).collect()) == Counter(
        row for row in rows if row[1] in filter_ids
    )
    assert Counter(anti_join_ids(docs, ids).collect()) == Counter(
        row for row in rows if row[1] not in filter_ids
    )
    assert semi_join_ids(docs, ids.limit(0)).isEmpty() and anti_join_ids(
        docs, ids.limit(0)
    ).count() == len(rows)


def test_prefilter_excludes_most_unmatched_rows_from_shuffle(spark):
    candidates_df, unmatched_df = joins._prefilter_by_ids(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert (
        20_000 <= candidates_df.count() < 20_500
        and candidates_df.count() + unmatched_df.count() == 200_000
    )


@pytest.mark.parametrize(
    ("name", "kind", "edges_per_task"),
    [(int, "long", 30), ("n{}".format, "string", 10_000)],
)
def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, name, kind, edges_per_task
):
    nodes = list(map(name, random.Random(5).sample(range(-50, 200), 120)))
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:100]),
        (nodes[100], nodes[101]),
    ]
    degenerate = [
        edges[0],
        edges[1][::-1],
        (nodes[110], nodes[110]),
        (nodes[111], None),
    ]
    result = connected_components(
        table(spark, edges + degenerate, f"a {kind}, b {kind}"), edges_per_task
    ).collect()
    assert sorted(result) == sorted(
        pair
        for pair in find_reference_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_connected_components_returns_no_rows_for_empty_graph(spark):
    assert connected_components(table(spark, [], "a long, b long")).collect() == []
