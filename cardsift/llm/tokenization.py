"""SentencePiece encoding and decoding, with large documents distributed across the cluster by a max-plus scan.

A large document is split into chunks at fixed offsets, even mid-word. Each chunk's transfer matrix is
computed independently. Only these small matrices are grouped to find the piece on which the best path crosses
each boundary; each chunk is then encoded separately. Other documents are encoded whole, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardsift.llm.batches import ddl_to_arrow_schema, select_id_and_text, slice_batches
from cardsift.llm.joins import broadcast_if_small
from cardsift.llm.lattice import Chunk, Lattice, find_best_boundary_states
from cardsift.llm.piece_model import PieceModel
from cardsift.runtime import materialize

# The search is vectorized across chunks, one character per step, so short chunks keep text without spaces fast.
CHUNK_CHARS = 8192
LARGE_DOC_BYTES = 65_536

# Each distinct word is searched once per slice, so larger slices avoid more duplicate work.
_SLICE_BYTES = 2 * 2**20
_ENCODED_SCHEMA = "doc_id long, ids array<int>, round_trip boolean"


class _Codec:
    """Per-task encoding and decoding state for a model."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.lattice = model, Lattice(model)
        self.normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._surfaces = pa.array(model.surfaces, pa.binary())

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        surfaces = self._surfaces.take(ids.flatten().fill_null(self.model.unknown_id))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null()), b""
        )
        dummy_prefix = b" " if self.model.adds_space else b""
        texts = joined.to_pylist()
        return [
            (
                None
                if text is None
                else text.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for text in texts
        ]


def _map_with_codec(
    df: DataFrame,
    model: PieceModel,
    batch_fn: Callable[[_Codec, pa.RecordBatch], dict],
    schema_ddl: str,
) -> DataFrame:
    schema = ddl_to_arrow_schema(schema_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            codec = codec or _Codec(model)
            yield pa.RecordBatch.from_pydict(batch_fn(codec, batch), schema)

    return df.mapInArrow(map_partition, schema_ddl)


def _document_key(doc_id: int | None, text: str) -> bytes:
    return xxhash.xxh3_128_digest(f"{doc_id} {text}".encode())


def _encode_whole_docs(codec: _Codec, batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    ids = codec.lattice.encode([codec.normalize(text) for text in texts])
    round_trip = [decoded == text for decoded, text in zip(codec.decode(ids), texts)]
    return {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}


def _split_into_chunks(
    large_docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Split documents into chunks across all partitions. Duplicate rows share chunks and are counted in ``copies``."""
    margin = int(model.lengths.max())

    def split_batch(codec: _Codec, batch: pa.RecordBatch) -> dict:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            key = _document_key(doc_id, text)
            normalized = codec.normalize(text)
            # Merge a short remainder into the last chunk so that no piece can cross two boundaries.
            boundaries = [
                0,
                *range(chunk_chars, len(normalized) - 2 * margin, chunk_chars),
                len(normalized),
            ]
            for chunk_no, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
                offset = max(start - margin, 0)
                rows.append(
                    (
                        key,
                        doc_id,
                        chunk_no,
                        normalized[offset : stop + margin],
                        start - offset,
                        stop - offset,
                    )
                )
        return dict(
            zip(("key", "doc_id", "chunk_no", *Chunk._fields), map(list, zip(*rows)))
        )

    chunks = _map_with_codec(
        large_docs,
        model,
        split_batch,
        "key binary, doc_id long, chunk_no int, text string, start int, stop int",
    )
    return materialize(
        chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))
    )


def _compute_transfer_matrices(codec: _Codec, batch: pa.RecordBatch) -> dict:
    chunks = list(map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields)))
    distinct_chunks = list(dict.fromkeys(chunks))
    matrices, overhangs = zip(
        *map(
            dict(
                zip(distinct_chunks, codec.lattice.transfer_matrices(distinct_chunks))
            ).get,
            chunks,
        )
    )
    scores = [matrix.ravel() for matrix in matrices]
    return {
        "key": batch["key"],
        "chunk_no": batch["chunk_no"],
        "scores": scores,
        "overhangs": list(overhangs),
    }


def _scan(document: pa.Table) -> pa.Table:
    """Compute how far the best path's pieces extend past the left and right boundary of each chunk in a document."""
    document = document.sort_by("chunk_no")
    overhangs = document["overhangs"].to_pylist()
    flat_matrices = document["scores"].to_pylist()
    matrices = [
        np.reshape(scores, (-1, len(exits)))
        for scores, exits in zip(flat_matrices, overhangs)
    ]
    best_overhangs = [
        exits[state]
        for exits, state in zip(overhangs, find_best_boundary_states(matrices)[1:])
    ]
    shifts = pa.array([0, *best_overhangs], pa.int32())
    return (
        document.select(["key", "chunk_no"])
        .append_column("skip", shifts[:-1])
        .append_column("extend", shifts[1:])
    )


def _encode_chunks(codec: _Codec, batch: pa.RecordBatch) -> dict:
    passthrough = {
        name: batch[name] for name in ("key", "doc_id", "copies", "chunk_no")
    }
    return {**passthrough, "ids": codec.lattice.encode(batch["text"].to_pylist())}


def _check_large_doc_round_trip(codec: _Codec, batch: pa.RecordBatch) -> dict:
    decoded_keys = pa.array(
        map(_document_key, batch["doc_id"].to_pylist(), codec.decode(batch["ids"])),
        batch["key"].type,
    )
    passthrough = {name: batch[name] for name in ("doc_id", "ids", "copies")}
    return {**passthrough, "round_trip": pc.equal(decoded_keys, batch["key"])}


def _encode_large_docs(
    large_docs: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    chunks = _split_into_chunks(large_docs, model, chunk_chars)
    matrices = _map_with_codec(
        chunks,
        model,
        _compute_transfer_matrices,
        "key binary, chunk_no int, scores array<double>, overhangs array<int>",
    )
    boundaries = materialize(
        matrices.groupBy("key").applyInArrow(
            _scan, "key binary, chunk_no int, skip int, extend int"
        )
    )
    aligned = chunks.join(
        broadcast_if_small(boundaries), ["key", "chunk_no"]
    ).withColumn(
        "text",
        F.expr("substring(text, start + skip + 1, stop + extend - start - skip)"),
    )
    encoded_chunks = _map_with_codec(
        aligned,
        model,
        _encode_chunks,
        "key binary, doc_id long, copies long, chunk_no int, ids array<int>",
    )
    encoded_docs = encoded_chunks.groupBy("key", "doc_id", "copies").agg(
        F.expr("flatten(sort_array(collect_list(struct(chunk_no, ids))).ids) AS ids")
    )
    checked = _map_with_codec(
        encoded_docs,
        model,
        _check_large_doc_round_trip,
        f"{_ENCODED_SCHEMA}, copies long",
    )
    return checked.withColumn("copies", F.expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    chunk_chars: int = CHUNK_CHARS,
    large_doc_bytes: int = LARGE_DOC_BYTES,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    The ids match the SentencePiece library regardless of chunking, except that a unigram model may pick a
    different path with the same score. ``round_trip`` is true if the ids decode to the original text; it is
    false if normalization changed the text or it contains U+2581, the model's space marker. Null and empty
    texts produce no ids. Duplicate rows and rows with a null ``doc_id`` are encoded normally.
    """
    if chunk_chars < 2 * model.lengths.max():
        raise ValueError("A chunk must be at least twice as long as the longest piece")
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) > large_doc_bytes
    encoded_small_docs = _map_with_codec(
        select_id_and_text(docs.filter(~is_large)),
        model,
        _encode_whole_docs,
        _ENCODED_SCHEMA,
    )
    encoded = encoded_small_docs.unionByName(
        _encode_large_docs(
            select_id_and_text(docs.filter(is_large)), model, chunk_chars
        )
    )
    if model.byte_ids is None:
        is_repeated_unknown = f"id = {model.unknown_id} AND id <=> get(ids, i - 1)"
        encoded = encoded.withColumn(
            "ids", F.expr(f"filter(ids, (id, i) -> NOT ({is_repeated_unknown}))")
        )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to null. Control ids are skipped, invalid UTF-8 bytes become U+FFFD, and null or
    out-of-vocabulary ids are treated as the unknown piece.
    """
    sanitized_ids = f"transform(ids, id -> int(if(id BETWEEN 0 AND {len(model.surfaces) - 1}, id, {model.unknown_id}))) AS ids"

    def decode_batch(codec: _Codec, batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}

    return _map_with_codec(
        encoded.selectExpr("bigint(doc_id) AS doc_id", sanitized_ids),
        model,
        decode_batch,
        "doc_id long, text string",
    )
