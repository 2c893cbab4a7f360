"""Vectorised tokenisation and 64-bit hashing of words and word n-grams. Hashes are deterministic across tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.operators.arrays import hash_uint64

# Lookup table of word bytes: all but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """A buffer of concatenated, newline-terminated texts with their text and word offsets."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return span_hashes(self.data, self.starts, self.ends)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of non-null texts."""
    large_strings = texts.cast(pa.large_string())
    _, offset_buffer, byte_buffer = large_strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<i4")


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Tokenise texts into maximal runs of the bytes flagged in the ``word_bytes`` lookup table."""
    empty_string = pa.scalar("", texts.type)
    line_feed = pa.scalar("\n", texts.type)
    data, offsets = text_bytes(
        pc.binary_join_element_wise(texts, empty_string, line_feed)
    )
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = hash_uint64(first_chunks + lengths.astype(np.uint64) * HASH_MULTIPLIER)
    long_spans = np.flatnonzero(lengths > 8)
    run_indices, positions = expand_run_lengths((lengths[long_spans] - 1) // 8)
    spans = long_spans[run_indices]
    offsets = 8 * positions + 8
    chunks = (
        uint64_view[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, hash_uint64(chunks ^ hash_uint64(offsets)))
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return hash_uint64(combined)


def word_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and hash of every ``width``-word n-gram within a single text."""
    text_indices, positions = expand_run_lengths(
        np.maximum(words.counts - width + 1, 0)
    )
    window_starts = words.word_offsets[text_indices] + positions
    return (
        text_indices,
        window_starts,
        window_hashes(words.hashes(), width)[window_starts],
    )
