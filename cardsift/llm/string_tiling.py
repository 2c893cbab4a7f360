"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of token hashes."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardsift.llm.words import HASH_MULTIPLIER, expand_run_lengths, window_hashes

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    """A run of tokens common to two sequences that doesn't overlap any other tile."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of unmarked tokens and prefix sums for hashing any window."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._sums = np.pad(
            np.cumsum(tokens * np.full(len(tokens), HASH_MULTIPLIER).cumprod()), (1, 0)
        )
        self._unshift = np.full(len(tokens), _HASH_MULTIPLIER_INVERSE).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and Karp-Rabin hash of each window with no marked tokens."""
        n_unmarked = np.pad(np.cumsum(self.free), (1, 0))
        starts = np.flatnonzero(n_unmarked[length:] - n_unmarked[:-length] == length)
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def _iter_unmarked_runs(
    item: _TokenSequence, doc: _TokenSequence, i: int, j: int, length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield a heap entry for each run of matching, unmarked tokens in the ``length`` tokens from positions i and j."""
    item_slice = slice(i, i + length)
    doc_slice = slice(j, j + length)
    is_match = (
        (item.tokens[item_slice] == doc.tokens[doc_slice])
        & item.free[item_slice]
        & doc.free[doc_slice]
    )
    for start, stop in (
        np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        yield start - stop, i + start, j + start


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, length: int
) -> list[tuple[int, int, int]]:
    """Find matches of at least ``length`` unmarked tokens by comparing tokens on the diagonals with a hash match."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        length
    ), doc.free_windows(length)
    order = np.argsort(item_hashes)
    low, high = (
        np.searchsorted(item_hashes[order], doc_hashes, side)
        for side in ("left", "right")
    )
    hits, offsets = expand_run_lengths(high - low)
    matches = []
    for diagonal in np.unique(
        doc_starts[hits] - item_starts[order[low[hits] + offsets]]
    ).tolist():
        i, j = max(-diagonal, 0), max(diagonal, 0)
        runs = _iter_unmarked_runs(
            item, doc, i, j, min(len(item.tokens) - i, len(doc.tokens) - j)
        )
        matches += [run for run in runs if -run[0] >= length]
    return matches


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until no run of ``min_match`` tokens remains.

    Ties are broken by the earliest start in the item, then by the earliest start in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    search_length = min(len(item_tokens), len(doc_tokens))
    while search_length >= min_match and item.free.sum() >= min_match:
        matches = _find_maximal_matches(item, doc, search_length)
        heapq.heapify(matches)
        while matches:
            neg_length, i, j = heapq.heappop(matches)
            item_unmarked = item.free[i : i - neg_length]
            doc_unmarked = doc.free[j : j - neg_length]
            if item_unmarked.all() and doc_unmarked.all():
                item_unmarked[:] = doc_unmarked[:] = False
                tiles.append(Tile(i, j, -neg_length))
            elif item_unmarked.any():
                for run in _iter_unmarked_runs(item, doc, i, j, -neg_length):
                    if -run[0] >= search_length:
                        heapq.heappush(matches, run)
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted, distinct positions covered by runs of ``length`` beginning at ``starts``."""
    return np.unique(starts[:, None] + np.arange(length))


class Excerpt:
    """A document's tokens at the ascending positions ``places``, indexed by n-grams of length ``min_match``.

    The cost of tiling against an item is proportional to their overlap, regardless of document length.
    """

    def __init__(self, tokens: np.ndarray, places: np.ndarray, min_match: int) -> None:
        self._tokens = tokens
        self._places = places
        self._min_match = min_match
        seeds = window_hashes(tokens, min_match)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item_tokens: np.ndarray) -> list[Tile]:
        """Return the same tiles as `greedy_string_tiling` on the full document, if the excerpt has every shared run."""
        item_seeds = np.unique(window_hashes(item_tokens, self._min_match))
        low, high = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        hits, offsets = expand_run_lengths(high - low)
        shared_indices = covered_positions(
            self._starts[low[hits] + offsets], self._min_match
        )
        # Fill each gap with a sentinel token that doesn't occur in the item, so that no tile can span a gap.
        gaps = np.flatnonzero(np.diff(self._places[shared_indices]) > 1) + 1
        sentinel = min(
            set(range(len(item_tokens) + 1)).difference(item_tokens.tolist())
        )
        tokens = np.insert(self._tokens[shared_indices], gaps, sentinel)
        positions = np.insert(self._places[shared_indices], gaps, -1)
        tiles = greedy_string_tiling(item_tokens, tokens, self._min_match)
        return [
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
        ]
