"""Tests for the grouped prefix-filtering Jaccard join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from cardsift.llm import jaccard_join
from cardsift.llm.jaccard_join import (
    build_index,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from cardsift.llm.shingles import Similarity, count_shingles
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    find_reference_components,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def build_shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


def make_near_duplicate_texts():
    """Build chains and clusters of near-threshold variants, texts sharing a passage, and small-vocabulary texts."""
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "X", "a b", "A\nb", "b a", "É", "é"]
    for seed in range(12):
        variants = [generate_text(seed, rng.choice([12, 40, 150]))]
        for _ in range(14):
            variants.append(
                apply_random_edits(rng.choice(variants[-3:]), rng, rng.randint(0, 2))
            )
        texts += variants
    texts += [
        f"{generate_text(99, 50)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 140)
    ]
    texts += [" ".join(rng.choices("pq", k=rng.randint(5, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def find_reference_pairs(sets, percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


@pytest.mark.parametrize(
    ("width", "percent", "sketch_bits", "is_large"),
    [(4, 85, 20, False), (5, 80, 2, True)],
)
def test_pairs_and_components_match_brute_force(
    spark, request, monkeypatch, width, percent, sketch_bits, is_large
):
    if is_large:
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", 3)
    texts = make_near_duplicate_texts()
    sets = [build_shingle_set(text, width) for text in texts]
    pairs = find_reference_pairs(sets, percent)
    index = build_index(
        make_documents(spark, texts), Similarity(width, percent), sketch_bits
    )
    components = find_reference_components(range(len(sets)), pairs)
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    expected = [
        (doc_id, len(shingles), components[doc_id], set_ids[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]
    assert sorted(find_similar_components(index).collect()) == expected
    expected_pairs = [
        (a, b, jaccard)
        for (a, b), jaccard in pairs.items()
        if set_ids[a] == a and set_ids[b] == b
    ]
    assert (
        sorted(find_similar_pairs(index).collect()) == expected_pairs
        and len(expected_pairs) > 100
    )
    assert index.sets.select("group_id").distinct().count() < index.sets.count()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_finds_pair_via_first_shingle_of_mixed_group(
    spark, monkeypatch, width, percent
):
    def simulate_large_corpus_counts(*args):
        counts = count_shingles(*args)
        return np.where(counts > 0, counts, 100)

    monkeypatch.setattr(jaccard_join, "count_shingles", simulate_large_corpus_counts)
    longer = [f"word{i}" for i in range(100 + width - 1)]
    original = longer[: percent + width - 1]
    variant = [*original[:-1], "changed"]
    # Repeating the final shingles keeps them out of the prefixes, so the original and its variant share a group.
    texts = [
        " ".join(words)
        for words in [
            original,
            variant,
            longer,
            *[original[-width:], variant[-width:]] * 3,
        ]
    ]
    pairs = find_reference_pairs(
        [build_shingle_set(text, width) for text in texts], percent
    )
    index = build_index(make_documents(spark, texts), Similarity(width, percent))
    assert sorted(
        index.sets.filter("set_id < 3").select("set_id", "group_id").collect()
    ) == [(0, 0), (1, 0), (2, 2)]
    components = {
        row.doc_id: row.component_id for row in find_similar_components(index).collect()
    }
    assert components == find_reference_components(range(len(texts)), pairs)
    assert sorted(find_similar_pairs(index).collect()) == [
        (0, 1, pairs[0, 1]),
        (0, 2, pairs[0, 2]),
    ]


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_and_count(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join, "_verify", verify_and_count)
    cluster = [
        (doc_id, apply_random_edits(generate_text(1, 200), rng, 1))
        for doc_id in range(10, 610)
    ]
    edge_cases = [
        cluster[0],
        cluster[1],
        (1, None),
        (2, None),
        (None, cluster[0][1]),
        (None, cluster[0][1]),
    ]
    docs = with_conflicting_columns(
        table(spark, cluster + edge_cases, DOCUMENT_COLUMNS),
        "component_id",
        "n",
        "size",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id or 0 for row in deduped_df.collect()
    ) == [0, 0, 1, 2, 10]
    assert sum(pair_counts) < 3 * len(cluster)


def test_index_prunes_rare_shingles_shared_by_texts_of_dissimilar_length(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "count_shingles", lambda *_: np.ones(4, np.int64))
    words = [f"word{i}" for i in range(1280)]
    texts = [" ".join(words[:length]) for length in (40, 80, 160, 320, 640, 1280, 1270)]
    index = build_index(make_documents(spark, texts))
    assert {row.group_id for row in index.postings.collect()} == {5, 6}
    assert [row[:2] for row in find_similar_pairs(index).collect()] == [(5, 6)]
