"""Detect benchmark items in a corpus using greedy string tiling, even if their sentences are reordered.

A tile is built from seeds: n-grams of ``min_match`` tokens shared by an item and a document. The corpus is
therefore scanned once, reducing each document to an excerpt of the tokens covered by benchmark seeds. A join on
seeds finds candidate pairs with enough item coverage, and tiling runs on the excerpts, so no corpus text is shuffled.
Pairs that share a quote, an n-gram of ``min_quote`` tokens, are also candidates, regardless of item length.
Tokens are case-folded alphanumeric sequences, so matching ignores punctuation and whitespace.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.batches import select_id_and_text, map_slices
from cardsift.llm.joins import join_lookup, broadcast_if_small, anti_join_ids
from cardsift.llm.string_tiling import Excerpt, covered_positions
from cardsift.llm.words import (
    Words,
    span_hashes,
    split_words,
    window_hashes,
    word_windows,
)
from cardsift.runtime import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.6
MIN_QUOTE = 13

# A seed or quote found in more than this many items is boilerplate, such as "which of the following".
STOCK_SEED_ITEMS = 32

# Maximum candidate items per tiling block, in case a document quotes an entire benchmark.
ITEMS_PER_BLOCK = 1000

# Fixed size of the single-hash Bloom filter that drops most non-benchmark seeds before the join.
_FILTER_BITS = 2**25

_ITEM_COLUMNS = ("item_id", "n_tokens")
_TILE_TYPE = "struct<item_start int, doc_start int, length int>"
_TOKEN_BYTES = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


def _tokens(texts: pa.Array) -> Words:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return split_words(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pN\pM]", " "),
        _TOKEN_BYTES,
    )


def _hash_tokens(texts: pa.Array) -> list[np.ndarray]:
    words = _tokens(texts)
    return np.split(words.hashes(), words.word_offsets[1:-1])


def _extract_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Extract each item's distinct seeds, with a coverage bitmask (``bits``) per 64-token ``segment``."""

    def kernel(batch: pa.RecordBatch) -> dict:
        words = _tokens(batch["text"])
        row_indices, starts, seeds = word_windows(words, min_match)
        return {
            "item_id": batch["item_id"].take(row_indices),
            "n_tokens": words.counts[row_indices],
            "seed": seeds.view(np.int64),
            "start": starts - words.word_offsets[row_indices],
        }

    seeds = map_slices(
        items, kernel, "item_id long, n_tokens long, seed long, start long"
    )
    positions = seeds.withColumn(
        "place", F.explode(F.sequence("start", F.col("start") + min_match - 1))
    )
    segments = positions.groupBy(
        *_ITEM_COLUMNS, "seed", F.expr("shiftright(place, 6) AS segment")
    )
    return materialize(
        segments.agg(F.expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"))
    )


def _extract_item_quotes(items: DataFrame, min_quote: int) -> DataFrame:
    """Extract each item's distinct non-boilerplate quotes. Duplicate texts count once toward the boilerplate limit."""

    def kernel(batch: pa.RecordBatch) -> dict:
        row_indices, _, quotes = word_windows(_tokens(batch["text"]), min_quote)
        return {
            name: batch[name].take(row_indices) for name in ("item_id", "text_key")
        } | {"quote": quotes.view(np.int64)}

    hashed_items = items.withColumn("text_key", F.xxhash64("text"))
    quotes = materialize(
        map_slices(
            hashed_items, kernel, "item_id long, text_key long, quote long"
        ).distinct()
    )
    boilerplate = (
        quotes.groupBy("quote")
        .agg(F.count_distinct("text_key").alias("n"))
        .filter(F.col("n") > STOCK_SEED_ITEMS)
    )
    flagged = join_lookup(quotes, materialize(boilerplate), ["quote"], "left")
    return materialize(flagged.filter("n IS NULL").select("item_id", "quote"))


def _count_covered_tokens(seeds: DataFrame, *group_cols: str) -> DataFrame:
    segments = seeds.groupBy(*group_cols, "segment").agg(
        F.expr("bit_count(bit_or(bits)) AS n_covered")
    )
    return segments.groupBy(*group_cols).agg(F.sum("n_covered").alias("n_covered"))


def _drop_boilerplate_seeds(item_seeds: DataFrame, min_coverage: float) -> DataFrame:
    """Drop boilerplate seeds, which would cause a many-to-many join explosion between documents and items.

    Instead, every pair gets the item's boilerplate token count as a ``credit``. No match is lost, since a match
    also needs a non-boilerplate seed. An item whose boilerplate alone reaches the threshold keeps all its seeds.
    """
    seed_flags = item_seeds.groupBy("seed").agg(
        (F.count_distinct("item_id") > STOCK_SEED_ITEMS).alias("is_stock")
    )
    flagged = join_lookup(
        item_seeds, materialize(seed_flags.filter("is_stock")), ["seed"], "left"
    )
    credits = _count_covered_tokens(
        flagged.filter("is_stock"), *_ITEM_COLUMNS
    ).withColumnRenamed("n_covered", "credit")
    with_credit = flagged.join(
        credits.filter(F.expr("credit / n_tokens") < min_coverage),
        list(_ITEM_COLUMNS),
        "left",
    )
    return materialize(
        with_credit.filter("is_stock IS NULL OR credit IS NULL")
        .drop("is_stock")
        .fillna({"credit": 0})
    )


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    bit_indices = item_seeds.selectExpr(f"int(seed & {_FILTER_BITS - 1}) AS bit")
    masks = bit_indices.groupBy(F.expr("shiftright(bit, 6) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits")
    )
    mask_table = masks.toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[mask_table["word"].to_numpy()] = mask_table["bits"].to_numpy()
    return bitmap


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _to_distinct_list_array(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    row_indices, values = np.unique(np.stack([row_indices, values]), axis=1)
    return _to_list_array(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def _extract_excerpts(
    texts: DataFrame, seed_filter: np.ndarray, min_match: int, min_quote: int
) -> DataFrame:
    """Extract each document's distinct ``seeds`` that pass the filter, and the ``tokens`` they cover.

    ``places`` holds those tokens' positions, and ``quotes`` their distinct contiguous n-grams of length ``min_quote``.
    """

    def kernel(batch: pa.RecordBatch) -> dict:
        words = _tokens(batch["text"])
        seed_rows, starts, hashes = word_windows(words, min_match)
        seeds = hashes.view(np.int64)
        filter_hits = np.flatnonzero(
            seed_filter[(seeds & (_FILTER_BITS - 1)) >> 6] >> (seeds & 63) & 1
        )
        token_indices = covered_positions(starts[filter_hits], min_match)
        offsets = np.searchsorted(token_indices, words.word_offsets)
        token_rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        positions = token_indices - words.word_offsets[token_rows]
        tokens = span_hashes(
            words.data, words.starts[token_indices], words.ends[token_indices]
        )
        quotes = window_hashes(tokens, min_quote).view(np.int64)
        first = slice(len(quotes))
        last = slice(min_quote - 1, None)
        is_contiguous = (token_rows[first] == token_rows[last]) & (
            positions[last] - positions[first] == min_quote - 1
        )
        return {
            "doc_id": batch["doc_id"],
            "seeds": _to_distinct_list_array(
                seed_rows[filter_hits], seeds[filter_hits], batch.num_rows
            ),
            "quotes": _to_distinct_list_array(
                token_rows[first][is_contiguous], quotes[is_contiguous], batch.num_rows
            ),
            "tokens": _to_list_array(tokens.view(np.int64), offsets),
            "places": _to_list_array(positions.astype(np.int32), offsets),
        }

    output_ddl = "doc_id long, seeds array<long>, quotes array<long>, tokens array<long>, places array<int>"
    return materialize(
        map_slices(texts, kernel, output_ddl).filter(
            "doc_id IS NOT NULL AND size(seeds) > 0"
        )
    )


def _find_candidate_pairs(
    excerpts: DataFrame,
    item_seeds: DataFrame,
    item_quotes: DataFrame,
    min_coverage: float,
) -> DataFrame:
    """Find document-item pairs with a shared quote or enough seed coverage; assign each a per-document ``block``."""
    doc_seeds = excerpts.select("doc_id", F.explode("seeds").alias("seed"))
    shared_seeds = join_lookup(
        doc_seeds, _drop_boilerplate_seeds(item_seeds, min_coverage), ["seed"]
    )
    max_coverage = F.expr("(n_covered + credit) / n_tokens")
    seed_matches = _count_covered_tokens(
        shared_seeds, "doc_id", *_ITEM_COLUMNS, "credit"
    ).filter(max_coverage >= min_coverage)
    quote_matches = join_lookup(
        excerpts.select("doc_id", F.explode("quotes").alias("quote")),
        item_quotes,
        ["quote"],
    )
    pairs = (
        seed_matches.selectExpr("doc_id", "item_id", "false AS is_quoted")
        .union(quote_matches.selectExpr("doc_id", "item_id", "true AS is_quoted"))
        .groupBy("doc_id", "item_id")
        .agg(F.expr("bool_or(is_quoted) AS is_quoted"))
    )
    block = F.ceil(
        F.dense_rank().over(Window.partitionBy("doc_id").orderBy("item_id"))
        / ITEMS_PER_BLOCK
    )
    return materialize(pairs.withColumn("block", block))


def _tile_blocks(blocks: DataFrame, min_match: int) -> DataFrame:
    """Run greedy string tiling between each row's excerpt and each of its ``item_texts``."""

    def kernel(batch: pa.RecordBatch) -> dict:
        items = _hash_tokens(batch["item_texts"].flatten())
        tilings, n_items = [], pc.list_value_length(batch["item_ids"]).to_numpy()
        for tokens, positions, n in zip(batch["tokens"], batch["places"], n_items):
            excerpt = Excerpt(
                tokens.values.to_numpy().view(np.uint64),
                positions.values.to_numpy(),
                min_match,
            )
            tilings += [
                excerpt.tiles(item) for item in items[len(tilings) : len(tilings) + n]
            ]
        n_covered = np.array([sum(tile.length for tile in tiles) for tiles in tilings])
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_items),
            "item_id": batch["item_ids"].flatten(),
            "coverage": n_covered / np.maximum([len(item) for item in items], 1),
            "tiles": tilings,
            "is_quoted": batch["are_quoted"].flatten(),
        }

    output_ddl = f"doc_id long, item_id long, coverage double, tiles array<{_TILE_TYPE}>, is_quoted boolean"
    return map_slices(blocks, kernel, output_ddl)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_quote: int = MIN_QUOTE,
) -> DataFrame:
    """Find the (``doc_id``, ``item_id``) pairs whose ``tiles`` cover at least ``min_coverage`` of the item's tokens.

    A pair also matches if the document contains ``min_quote`` consecutive tokens of the item, unless that n-gram
    is boilerplate (found in more than `STOCK_SEED_ITEMS` distinct items), which only counts toward coverage.

    Both inputs need a ``text`` column. Each tile holds its start token offsets in the item and document, and its
    length. Null texts, texts with fewer than ``min_match`` tokens and rows with a null ID never match. Duplicate
    rows produce duplicate pairs. Both inputs can be large.
    """
    if min(min_match, min_quote) < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A match needs at least one token, and the coverage must be above 0 and at most 1"
        )
    items = select_id_and_text(benchmark, "item_id").filter("item_id IS NOT NULL")
    min_quote = max(min_quote, min_match)
    item_seeds = _extract_item_seeds(items, min_match)
    item_quotes = _extract_item_quotes(items, min_quote)
    excerpts = _extract_excerpts(
        select_id_and_text(docs), _build_seed_filter(item_seeds), min_match, min_quote
    )
    blocks = (
        join_lookup(
            _find_candidate_pairs(excerpts, item_seeds, item_quotes, min_coverage),
            items,
            ["item_id"],
        )
        .groupBy("doc_id", "block")
        .agg(F.expr("collect_list(struct(item_id, text, is_quoted)) AS items"))
        .selectExpr(
            "doc_id",
            "items.item_id AS item_ids",
            "items.text AS item_texts",
            "items.is_quoted AS are_quoted",
        )
    )
    # Force a sort-merge join: repetitive excerpts compress so well that file size underestimates broadcast size.
    joined = excerpts.drop("seeds").hint("merge").join(blocks, "doc_id")
    has_quote = F.col("is_quoted") & (F.array_max("tiles.length") >= min_quote)
    return (
        _tile_blocks(joined, min_match)
        .filter((F.col("coverage") >= min_coverage) | has_quote)
        .drop("is_quoted")
    )


def _select_max_coverage_items(passages: DataFrame) -> DataFrame:
    top_matches = passages.groupBy("doc_id").agg(
        F.expr("min(struct(-coverage AS gap, item_id)) AS worst")
    )
    return materialize(
        top_matches.selectExpr("doc_id", "worst.item_id", "-worst.gap AS coverage")
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_quote: int = MIN_QUOTE,
) -> DataFrame:
    """Return ``doc_id`` and ``contaminated`` per input row, with the top match's ``item_id`` and ``coverage``, if any.

    Matches are ranked by coverage, with ties broken by smallest item ID. An empty benchmark flags no documents.
    """
    passages = find_benchmark_passages(
        docs, benchmark, min_match, min_coverage, min_quote
    )
    top_matches = broadcast_if_small(_select_max_coverage_items(passages))
    joined = docs.select("doc_id").join(top_matches, "doc_id", "left")
    return joined.selectExpr(
        "doc_id", "coverage IS NOT NULL AS contaminated", "item_id", "coverage"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_quote: int = MIN_QUOTE,
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag, preserving all columns."""
    passages = find_benchmark_passages(
        docs, benchmark, min_match, min_coverage, min_quote
    )
    return anti_join_ids(docs, _select_max_coverage_items(passages).select("doc_id"))
