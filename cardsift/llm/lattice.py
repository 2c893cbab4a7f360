"""Batched Viterbi decoding over piece lattices, with max-plus transfer matrices for chunked documents.

A path crosses the boundary between two chunks on exactly one piece: the one that covers the last character
before the boundary. These pieces are the boundary's states. A chunk's transfer matrix holds the best score from
each state of its left boundary to each state of its right boundary.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardsift.llm.batches import split_ranges_by_size
from cardsift.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel
from cardsift.llm.words import (
    HASH_MULTIPLIER,
    expand_run_lengths,
    lengths_to_offsets,
    text_bytes,
)

_CHARS_PER_SWEEP = 100_000
_CACHE_BITS = 20
_END_OF_STRING = 0x110000
_WORD_BREAK_PATTERN = re.compile(f"(?<=[^{SPACE_MARK}]){SPACE_MARK}")


class Chunk(NamedTuple):
    """The slice ``text[start:stop]`` of a normalized document. ``text`` includes any surrounding context."""

    text: str
    start: int
    stop: int


class _Nodes(NamedTuple):
    """Lattice nodes for concatenated strings: one before each character and one at the end of each string."""

    points: np.ndarray
    offsets: np.ndarray


def _build_nodes(strings: Sequence[str]) -> _Nodes:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), "<i4"
    ).copy()
    code_points[offsets[1:] - 1] = _END_OF_STRING
    return _Nodes(code_points, offsets)


class Lattice:
    """A per-task Viterbi decoder that caches which pairs of BPE pieces may be adjacent."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._cached_pairs = np.full(2**_CACHE_BITS, -1)

    def _edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every matching piece. Out-of-vocabulary characters get the unknown piece."""
        trie = self.model.trie
        starts = np.flatnonzero(code_points != _END_OF_STRING)
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        matches = []
        while len(starts) or not matches:
            nodes = trie.descend(nodes, code_points[starts + depth])
            pieces = trie.piece_at[nodes]
            if depth == 0:
                pieces[pieces == NO_PIECE] = self.model.unknown_id
            terminal = np.flatnonzero(pieces != NO_PIECE)
            active = np.flatnonzero(nodes)
            matches.append((starts[terminal], pieces[terminal]))
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
        return tuple(map(np.concatenate, zip(*matches)))

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition score of each piece given the previous piece."""
        if self.model.merges is None:
            return self.model.weights[pieces]
        # Each cache entry packs both piece ids, with the lowest bit set if they may be adjacent.
        keys = prev_pieces << 32 | pieces << 1
        slots = (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._cached_pairs[slots]
        misses = np.flatnonzero(entries & -2 != keys)
        if len(misses):
            entries[misses] = keys[misses] | self.model.merges.stay_apart(
                prev_pieces[misses], pieces[misses]
            )
            self._cached_pairs[slots[misses]] = entries[misses]
        return np.where(entries & 1, 0.0, -np.inf)

    def _sweep(
        self, nodes: _Nodes, prev_pieces: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning the score and last piece of the best path to each node.

        All strings advance one character per step. Edges within a step end at distinct nodes, and ties
        are broken in favour of the longer last piece.
        """
        starts, pieces = self._edges(nodes.points)
        sizes = np.diff(nodes.offsets)
        steps = expand_run_lengths(sizes)[1].astype(np.min_scalar_type(sizes.max()))[
            starts
        ]
        order = np.argsort(steps, kind="stable")
        starts, pieces = starts[order], pieces[order]
        ends = starts + self.model.lengths[pieces]
        best_scores = np.full(len(nodes.points), -np.inf)
        last_pieces = np.full(len(nodes.points), self.model.unknown_id)
        best_scores[nodes.offsets[:-1]], last_pieces[nodes.offsets[:-1]] = (
            0,
            prev_pieces,
        )
        for low, high in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
            start = starts[low:high]
            piece = pieces[low:high]
            end = ends[low:high]
            score = best_scores[start] + self._weights(last_pieces[start], piece)
            improved = np.flatnonzero(score > best_scores[end])
            improved_nodes = end[improved]
            best_scores[improved_nodes], last_pieces[improved_nodes] = (
                score[improved],
                piece[improved],
            )
        return best_scores, last_pieces

    def _best_paths(self, strings: Sequence[str]) -> pa.ListArray:
        """Return the piece ids on the best path through each non-empty string."""
        model, nodes = self.model, _build_nodes(strings)
        _, last_pieces = self._sweep(nodes, model.unknown_id)
        on_path = np.zeros(len(last_pieces), bool)
        starts = nodes.offsets[:-1]
        cursors = nodes.offsets[1:] - 1
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - model.lengths[last_pieces[cursors]]
            starts, cursors = starts[cursors > starts], cursors[cursors > starts]
        ends = np.flatnonzero(on_path)
        ids = last_pieces[ends]
        if model.byte_ids is not None:
            is_unknown = ids == model.unknown_id
            widths = np.ones(len(ids), np.int64)
            code_points = nodes.points[ends[is_unknown] - 1]
            widths[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            ids = np.repeat(ids, widths)
            ends = np.repeat(ends, widths)
            utf8_bytes = np.frombuffer(
                code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == model.unknown_id] = model.byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, nodes.offsets).astype(np.int32), ids.astype(np.int32)
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode normalized texts as piece ids. If no piece spans two words, each distinct word is encoded once."""
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.model.splits_at_words:
            lead, middle, tail = SPACE_MARK.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == tail)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=0) != 3]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        all_words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = all_words.dictionary_encode()
        ranges = split_ranges_by_size(
            np.diff(text_bytes(words.dictionary)[1]), _CHARS_PER_SWEEP
        )
        paths = [
            self._best_paths(words.dictionary[start:stop].to_numpy(False).tolist())
            for start, stop in ranges
        ]
        ids = pa.concat_arrays(paths or [pa.array([], pa.list_(pa.int32()))]).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _states(self, text: str, boundary: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of each boundary state, in the same order for both adjacent chunks."""
        max_length = int(self.model.lengths.max())
        starts, pieces = self._edges(
            _build_nodes([text[boundary - max_length : boundary + max_length]]).points
        )
        covers_boundary = (starts < max_length) & (
            starts + self.model.lengths[pieces] >= max_length
        )
        return starts[covers_boundary] + boundary - max_length, pieces[covers_boundary]

    def transfer_matrices(
        self, chunks: Sequence[Chunk]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each chunk's transfer matrix (up to a constant) and how far each exit state extends past its end.

        The start and end of the document have one state each. Text between a chunk's first and last word
        breaks is common to all paths, so it is skipped.
        """
        model = self.model
        segments = []
        prev_pieces = []
        exits = []
        for text, start, stop in chunks:
            entry_states = (
                self._states(text, start)
                if start
                else (np.array([-1]), np.array([model.unknown_id]))
            )
            final_state = np.array([stop]), np.array([model.unknown_id])
            exit_starts, exit_pieces = (
                self._states(text, stop) if stop < len(text) else final_state
            )
            overhangs = (
                np.minimum(exit_starts + model.lengths[exit_pieces], len(text)) - stop
            )
            entry_ends = entry_states[0] + model.lengths[entry_states[1]]
            first_break = model.splits_at_words and _WORD_BREAK_PATTERN.search(
                text, entry_ends.max() + 1, exit_starts.min()
            )
            if first_break:
                last_break = len(
                    text[: text.rfind(SPACE_MARK, 0, exit_starts.min())].rstrip(
                        SPACE_MARK
                    )
                )
                text = text[: first_break.start()] + text[last_break:]
                exit_starts = exit_starts - (last_break - first_break.start())
            for entry_end, piece in zip(entry_ends, entry_states[1]):
                segments.append(
                    (
                        text[entry_end : exit_starts.max()],
                        exit_starts - entry_end,
                        exit_pieces,
                    )
                )
                prev_pieces.append(piece)
            exits.append((len(segments), overhangs))
        rows = []
        for low, high in split_ranges_by_size(
            np.array([len(segment[0]) + 1 for segment in segments]),
            4 * _CHARS_PER_SWEEP,
        ):
            nodes = _build_nodes([segment[0] for segment in segments[low:high]])
            best_scores, last_pieces = self._sweep(
                nodes, np.array(prev_pieces[low:high])
            )
            for offset, (_, positions, pieces) in zip(
                nodes.offsets, segments[low:high]
            ):
                rows.append(
                    best_scores[offset + positions]
                    + self._weights(last_pieces[offset + positions], pieces)
                )
        bounds = pairwise([0, *(stop for stop, _ in exits)])
        return [
            (np.array(rows[low:high]), overhangs)
            for (low, high), (_, overhangs) in zip(bounds, exits)
        ]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent text spans. The max-plus product is associative."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary, including the start and end of the document.

    Adjacent matrices are multiplied in a tree reduction. Backtracking then uses the known states at both
    ends of each product to recover the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    outer_states = find_best_boundary_states(
        [max_plus_product(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = [0]
    for pair, (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        if len(pair) == 2:
            states.append(int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states
