"""A SentencePiece model as the arrays that a vectorised path search needs.

A unigram model asks for the path of pieces with the highest sum of scores. A BPE model has no such scores,
but its result is the only path on which every two neighbouring pieces, encoded on their own, stay those two
pieces (Berglund and van der Merwe, 2023). Weighing such steps 0 and all others minus infinity makes it a
best path too, so one max-plus search serves both kinds and gives the library's own ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from cardsift.llm.words import lengths_to_offsets

SPACE_MARK = "▁"
NO_PIECE = -1
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Field numbers and enumeration values of the model's protocol buffer.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX, _DUMMY_PREFIX = 24, 3

_POINT_BITS = 21


class Trie(NamedTuple):
    """The pieces by their code points. Node 0 is the root, and link number n leads to node n + 1."""

    links: pd.Index
    piece_at: np.ndarray

    def descend(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The child of each node for a code point, or 0 if it has none."""
        return self.links.get_indexer(nodes << _POINT_BITS | points) + 1


class Merges(NamedTuple):
    """How BPE builds each piece: its outer symbols before every merge and at the end, and that merge's score."""

    pairs: pd.Index
    pair_scores: np.ndarray
    first_step: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_score: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two pieces are both finished before a merge across their border gets its turn."""
        verdicts = np.zeros(len(left), bool)
        undecided = np.arange(len(left))
        i = self.first_step[left]
        j = self.first_step[right]
        while len(undecided):
            across = self.pair_scores[
                self.pairs.get_indexer(self.rightmost[i] << 32 | self.leftmost[j])
            ]
            in_left = self.next_score[i]
            in_right = self.next_score[j]
            # Of merges with equal scores, the leftmost is made first.
            intact = (across <= in_left) | (across < in_right)
            finished = np.maximum(in_left, in_right) == -np.inf
            verdicts[undecided[intact & finished]] = True
            going_on = intact & ~finished
            i = i + (in_left >= in_right)
            j = j + (in_left < in_right)
            undecided = undecided[going_on]
            i = i[going_on]
            j = j[going_on]
        return verdicts


class PieceModel(NamedTuple):
    """Everything that tasks need to encode and decode. ``merges`` is None for a unigram model."""

    serialized: bytes
    trie: Trie
    merges: Merges | None
    weights: np.ndarray
    lengths: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: list[bytes]
    adds_space: bool
    splits_at_words: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""
    position = 0

    def varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while position < len(message):
        number, wire_type = divmod(varint(), 8)
        if wire_type == 0:
            yield number, varint()
        else:
            size = varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield number, message[position - size : position]


def _build_trie(ids: dict[str, int]) -> Trie:
    links, piece_at = {}, [NO_PIECE]
    for piece, piece_id in ids.items():
        node = 0
        for character in piece:
            node = links.setdefault(node << _POINT_BITS | ord(character), len(piece_at))
            if node == len(piece_at):
                piece_at.append(NO_PIECE)
        piece_at[node] = piece_id
    return Trie(pd.Index(np.fromiter(links, np.int64)), np.array(piece_at))


def _build_merges(
    ids: dict[str, int], scores: list[float], unknown_id: int
) -> tuple[Merges, dict[str, int]]:
    """The merge tables, and the pieces that merging can arrive at."""
    histories = [[(unknown_id, unknown_id, -np.inf)] for _ in scores]
    pairs = {}
    reachable = {}
    for piece, piece_id in ids.items():
        symbols, history = list(piece), []
        while True:
            options = [
                (scores[ids[a + b]], -at)
                for at, (a, b) in enumerate(pairwise(symbols))
                if a + b in ids
            ]
            score, minus_at = max(options, default=(-np.inf, 0))
            history.append(
                (
                    ids.get(symbols[0], unknown_id),
                    ids.get(symbols[-1], unknown_id),
                    score,
                )
            )
            if not options:
                break
            symbols[-minus_at] += symbols.pop(1 - minus_at)
        if len(symbols) == 1:
            histories[piece_id], reachable[piece] = history, piece_id
            if len(history) > 1:
                left, right, score = history[-2]
                pairs[left << 32 | right] = score
    leftmost, rightmost, next_score = map(
        np.array, zip(*(step for history in histories for step in history))
    )
    first_step = lengths_to_offsets(np.array([len(history) for history in histories]))[
        :-1
    ]
    pair_scores = np.array([*pairs.values(), -np.inf])
    pair_index = pd.Index(np.fromiter(pairs, np.int64))
    return (
        Merges(pair_index, pair_scores, first_step, leftmost, rightmost, next_score),
        reachable,
    )


def parse_piece_model(serialized: bytes) -> PieceModel:
    """Prepare the contents of a model file. Models that this search can't follow raise ValueError."""
    fields = list(_fields(serialized))
    types = [
        dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
        for number, value in fields
        if number == _PIECES
    ]
    trainer, normalizer = (
        dict(_fields(b"".join(value for number, value in fields if number == wanted)))
        for wanted in (_TRAINER, _NORMALIZER)
    )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if (
        model_type not in (_UNIGRAM, _BPE)
        or trainer.get(_SPACE_AS_SUFFIX)
        or {_USER_DEFINED, _UNUSED} & set(types)
    ):
        raise ValueError(
            "Only unigram and BPE models with leading spaces and no user-defined or unused pieces work"
        )

    processor = SentencePieceProcessor(model_proto=serialized)
    pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(types))]
    scores = [processor.get_score(piece_id) for piece_id in range(len(types))]
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if types[piece_id] == _NORMAL
    }
    unknown_id = processor.unk_id()
    merges = None
    weights = np.zeros(len(pieces))
    surfaces = [
        piece.replace(SPACE_MARK, " ").encode() if piece in ids else b""
        for piece in pieces
    ]
    surfaces[unknown_id] = processor.decode([unknown_id]).encode()
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    if processor.is_byte(int(byte_ids[0])):
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
    else:
        byte_ids = None
    if model_type == _BPE:
        merges, ids = _build_merges(ids, scores, unknown_id)
    else:
        weights[:] = scores
        weights[unknown_id] = min(scores[piece_id] for piece_id in ids.values()) - 10
    return PieceModel(
        serialized=serialized,
        trie=_build_trie(ids),
        merges=merges,
        weights=weights,
        lengths=np.array([len(piece) if piece in ids else 1 for piece in pieces]),
        unknown_id=unknown_id,
        byte_ids=byte_ids,
        surfaces=surfaces,
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        splits_at_words=not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids
        ),
    )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file of this machine; by default the BPE model in the folder that ``TOKENIZER_DIR`` names.

    The model travels with the tasks, so executors don't need the file.
    """
    return parse_piece_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)).read_bytes()
    )
