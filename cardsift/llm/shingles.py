"""Text shingling, set signatures and candidate filters for a Jaccard similarity join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cardsift.llm.batches import map_slices, slice_batches
from cardsift.llm.words import split_words, window_hashes

_STRIPES = 256
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, in ``percent``, over sets of ``shingle_words``-word shingles.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle has a single
    shingle; a text without words has none and never matches. Shingles are compared as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100"
            )

    def holds(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` shingles meet the threshold. Accepts numbers or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def room(self, overlap, size):
        """Return ``percent`` times the maximum size of a similar set, given this set's ``size`` and their ``overlap``."""
        return (100 + self.percent) * overlap - self.percent * size

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees at least one shingle in common with every similar set."""
        return size * (100 - self.percent) // 100 + 1


def _hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the shingle hashes of each text, including duplicates."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    for start, stop in pairwise(words.word_offsets.tolist()):
        if stop - start >= width:
            yield windows[start : stop - width + 1]
        else:
            yield window_hashes(hashes[start:stop], max(stop - start, 1))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for shingles in _hash_shingles(texts, width):
        sorted_hashes = np.sort(shingles)
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first]


def _sketch_indices(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    return shingles.view(np.int64) & (n_cells - 1)


def count_shingles(
    texts: DataFrame, similarity: Similarity, sketch_bits: int
) -> np.ndarray:
    """Count the shingles of all texts in a frequency sketch with ``2**sketch_bits`` cells.

    A frequent shingle gives its cell a high count, which is accurate enough for prefix ordering. Each task
    emits one partial sketch, and the partial sketches are summed by stripe.
    """
    n_cells = 2**sketch_bits

    def stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array(
            [stripe.tobytes() for stripe in stripes.values()], pa.binary()
        )
        return pa.record_batch(
            {"stripe": pa.array(list(stripes), pa.int32()), "counts": counts}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sketch = np.zeros(n_cells, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                partial_sketch,
                _sketch_indices(
                    np.concatenate(
                        [*_hash_shingles(batch["text"], similarity.shingle_words)]
                    ),
                    n_cells,
                ),
                1,
            )
        yield stripes_to_batch(
            {
                stripe_id: stripe
                for stripe_id, stripe in enumerate(
                    np.array_split(partial_sketch, _STRIPES)
                )
                if stripe.any()
            }
        )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for stripe_id, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                sums[stripe_id] += np.frombuffer(counts.as_buffer(), np.int64)
        yield stripes_to_batch(sums)

    schema = "stripe int, counts binary"
    sketch = np.zeros(n_cells, np.int64)
    stripes = np.array_split(sketch, _STRIPES)
    for row in (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(sum_stripes, schema)
        .collect()
    ):
        stripes[row.stripe] += np.frombuffer(row.counts, np.int64)
    return sketch


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with one to two bits per shingle. Each bit is the parity of the number of shingles hashed to it."""
    n_bits = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(_sketch_indices(shingles, n_bits), minlength=n_bits) & 1,
        bitorder="little",
    ).tobytes()


def _count_differing_bits(bitmap: bytes, other: bytes) -> int:
    """Return a lower bound on the symmetric difference size. The longer bitmap is XOR-folded onto the shorter."""
    width = min(len(bitmap), len(other))
    concatenated = bitmap + other
    folded = 0
    for start in range(0, len(concatenated), width):
        folded ^= int.from_bytes(concatenated[start : start + width], "little")
    return folded.bit_count()


def profile_texts(
    texts: DataFrame, similarity: Similarity, sketch: np.ndarray
) -> DataFrame:
    """Compute each row's shingle set ``size`` and digest, ``prefix`` of rarest shingles, and parity ``bitmap``.

    ``group_key`` is a digest of the size and prefix. The first ``n_rare`` shingles of the prefix have
    sketch counts at or below the median, so none of them can be very frequent.
    """
    counts = np.minimum(sketch, int(_LOW_HALF_MASK)).astype(np.uint32)
    median = int(np.median(counts))

    def profile_batch(batch: pa.RecordBatch) -> dict:
        columns = defaultdict(list)
        for shingles in shingle_sets(batch["text"], similarity.shingle_words):
            size = len(shingles)
            # Pack the count into the high 32 bits and the hash rank into the low 32, so one sort orders by both.
            sort_keys = counts[_sketch_indices(shingles, len(counts))].astype(
                np.uint64
            ) << _HALF_BITS | np.arange(size, dtype=np.uint64)
            sort_keys = np.sort(sort_keys)[: similarity.prefix_length(size)]
            prefix = shingles[sort_keys & _LOW_HALF_MASK]
            columns["size"].append(size)
            columns["set_key"].append(xxhash.xxh3_128_digest(shingles))
            columns["group_key"].append(xxhash.xxh3_128_digest(prefix, seed=size))
            columns["prefix"].append(prefix.view(np.int64))
            columns["n_rare"].append(
                np.count_nonzero(sort_keys >> _HALF_BITS <= median)
            )
            columns["bitmap"].append(_parity_bitmap(shingles))
        return {"doc_id": batch["doc_id"], **columns}

    schema = "doc_id long, size long, set_key binary, group_key binary, prefix array<long>, n_rare int, bitmap binary"
    return map_slices(texts, profile_batch, schema)


def filter_pairs_by_bitmap(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``id_a``, ``id_b`` pairs that could meet the threshold, based on their sizes and bitmaps."""

    def filter_batch(batch: pa.RecordBatch) -> dict:
        size = batch["size_a"].to_numpy()
        other_size = batch["size_b"].to_numpy()
        differing_bits = np.fromiter(
            map(
                _count_differing_bits,
                batch["bitmap_a"].to_pylist(),
                batch["bitmap_b"].to_pylist(),
            ),
            int,
        )
        is_candidate = similarity.holds(
            (size + other_size - differing_bits) // 2, size, other_size
        )
        return {name: batch[name].filter(is_candidate) for name in ("id_a", "id_b")}

    return map_slices(pairs, filter_batch, "id_a long, id_b long")


def filter_pairs_by_jaccard(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``id_a``, ``id_b`` pairs whose ``text_a`` and ``text_b`` are similar, with their ``jaccard`` index."""

    def filter_batch(batch: pa.RecordBatch) -> dict:
        sets_by_side = (
            shingle_sets(batch[name], similarity.shingle_words)
            for name in ("text_a", "text_b")
        )
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in zip(*sets_by_side)
        ]
        overlap, size, other_size = np.array(sizes).T
        is_similar = similarity.holds(overlap, size, other_size) & (overlap > 0)
        jaccard = overlap[is_similar] / (size + other_size - overlap)[is_similar]
        return {
            "id_a": batch["id_a"].filter(is_similar),
            "id_b": batch["id_b"].filter(is_similar),
            "jaccard": jaccard,
        }

    return map_slices(pairs, filter_batch, "id_a long, id_b long, jaccard double")
