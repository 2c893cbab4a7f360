"""Tests for greedy string tiling against a brute-force reference, and for benchmark contamination detection."""

import random

import numpy as np
import pytest

from cardsift.llm import decontamination
from cardsift.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    flag_contamination,
)
from cardsift.llm.string_tiling import Excerpt, greedy_string_tiling
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

ITEM_COLUMNS = "item_id long, text string"


def find_reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(i, j):
        return next(
            (n for n, (a, b) in enumerate(zip(item[i:], doc[j:])) if a != b),
            min(len(item) - i, len(doc) - j),
        )

    while item and doc:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        if -neg_length < min_match:
            break
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], doc[j : j - neg_length] = ["taken"] * -neg_length, [
            "used"
        ] * -neg_length
    return tiles


def test_greedy_string_tiling_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        vocab_size = rng.integers(1, 4)
        item, doc = (
            rng.integers(vocab_size, size=rng.integers(35), dtype=np.uint64)
            for _ in range(2)
        )
        min_match = int(rng.integers(1, 5))
        assert greedy_string_tiling(item, doc, min_match) == find_reference_tiles(
            item.tolist(), doc.tolist(), min_match
        )


def test_tiles_do_not_span_excerpt_gaps():
    rng = np.random.default_rng(2)
    for _ in range(300):
        item, doc = (
            rng.integers(vocab_size, size=rng.integers(40), dtype=np.uint64)
            for vocab_size in (3, 4)
        )
        positions = np.flatnonzero(doc < 3)
        min_match = int(rng.integers(1, 5))
        tiles = Excerpt(doc[positions], positions, min_match).tiles(item)
        assert tiles == find_reference_tiles(item.tolist(), doc.tolist(), min_match)


@pytest.mark.parametrize("stock_seed_items", [1, 32])
def test_seed_join_finds_all_matching_pairs(
    spark, either_join, monkeypatch, stock_seed_items
):
    monkeypatch.setattr(decontamination, "STOCK_SEED_ITEMS", stock_seed_items)
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 2)
    rng = random.Random(3)
    items = [rng.choices("pqr", k=rng.randint(2, 14)) for _ in range(8)]
    docs = [rng.choices("pqr", k=rng.randint(2, 30)) for _ in range(40)]
    expected = [
        (doc_id, item_id, coverage, tiles)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in find_reference_tiles(item, doc, 3))
            / len(item)
        )
        >= 0.6
        for tiles in [find_reference_tiles(item, doc, 3)]
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_COLUMNS)
    result = find_benchmark_passages(
        make_documents(spark, map(" ".join, docs)), benchmark, min_match=3
    )
    assert sorted(result.collect()) == expected != []


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    first = "Straße " + generate_text(1, 9, "south")
    second = generate_text(2, 10)
    third = generate_text(3, 10)
    item = f"{first} {second} {third}"
    rows = [
        (10, f"{generate_text(4, 20_000)} {item}"),
        (11, f"{third} {generate_text(5, 30)} {first} filler {second}"),
        (12, "“" + item.upper().replace(" ", " —\xa0") + "”"),
        (13, f"{second} {second} {second}"),
        *[(14, f"{third} {second}")] * 2,
        (None, item),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENT_COLUMNS), "coverage", "item_id", "seed"
    )
    items = [
        (8, item),
        (7, item),
        (7, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "x"),
    ]
    benchmark = table(spark, items, ITEM_COLUMNS)
    flags = flag_contamination(
        docs, with_conflicting_columns(benchmark, "doc_id")
    ).collect()
    assert len(flags) == len(rows)
    expected = [(doc_id, True, 7, 1.0) for doc_id in (10, 11, 12)] + [
        (14, True, 7, 2 / 3)
    ] * 2
    assert sorted(row for row in flags if row.contaminated) == expected
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and clean_df.count() == len(rows) - 5


def test_matches_full_benchmark_copy_and_skips_tiling_boilerplate_only_docs(
    spark, monkeypatch
):
    instruction = generate_text(9000, 40, "south")
    tiled_blocks = []
    items = [f"{instruction} {generate_text(item_id, 50)}" for item_id in range(120)]
    docs = make_documents(
        spark,
        [
            " ".join(items),
            *(f"{instruction} {generate_text(n, 30, 'south')}" for n in range(50)),
        ],
    )
    original_tile_blocks = decontamination._tile_blocks

    def spy_tile_blocks(blocks, min_match):
        tiled_blocks.extend(blocks.selectExpr("doc_id", "size(item_ids)").collect())
        return original_tile_blocks(blocks, min_match)

    monkeypatch.setattr(decontamination, "_tile_blocks", spy_tile_blocks)
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 50)
    result = find_benchmark_passages(docs, table(spark, enumerate(items), ITEM_COLUMNS))
    assert sorted(result.collect()) == [
        (0, item_id, 1.0, [(0, 90 * item_id, 90)]) for item_id in range(120)
    ]
    assert sorted(tiled_blocks) == [(0, 20), (0, 50), (0, 50)]


def test_flags_long_quotation_regardless_of_coverage(spark, either_join):
    words = [f"word{i}" for i in range(59)]
    filler = generate_text(1, 20)
    quoted = [words[10:45], words[:13], words[-13:]]
    too_short = [
        words[:12],
        [*words[:12], "gap", *words[12:24]],
        words[12:24] + words[:12],
    ]
    texts = [f"{filler} {' '.join(span)} {filler}" for span in quoted + too_short]
    docs = make_documents(
        spark, [*texts, " ".join(words[:8]), " ".join(words[8:16])]
    ).coalesce(1)
    flags = flag_contamination(docs, table(spark, [(7, " ".join(words))], ITEM_COLUMNS))
    expected = [(doc_id, True, 7, len(span) / 59) for doc_id, span in enumerate(quoted)]
    assert sorted(flags.collect()) == expected + [
        (doc_id, False, None, None) for doc_id in range(3, 8)
    ]


def test_detects_quotation_when_all_seeds_are_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "STOCK_SEED_ITEMS", 1)
    words = [f"word{i}" for i in range(59)]
    items = [
        *[" ".join(words)] * 2,
        *(
            f"{' '.join(span)} {generate_text(1, 40)}"
            for span in (words[:9], words[4:13])
        ),
    ]
    docs = make_documents(spark, [" ".join(words[:13]), " ".join(words[:12])])
    clean_df = drop_contaminated(docs, table(spark, enumerate(items), ITEM_COLUMNS))
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_empty_benchmark_flags_no_documents(spark):
    flags = flag_contamination(
        make_documents(spark, [generate_text(1, 30)]), table(spark, [], ITEM_COLUMNS)
    )
    assert flags.collect() == [(0, False, None, None)]
