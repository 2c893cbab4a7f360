"""Language identification using a recurrent network that classifies every byte of each text.

Texts are split into consecutive windows that are processed in batches, so one long text parallelizes as well
as many short ones. A document's probabilities are averaged over all its bytes. Prediction requires no
shuffle; fitting collects a bounded sample of labelled excerpts to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm import gru
from cardsift.llm.batches import (
    clean_text,
    filter_by_text,
    select_id_and_text,
    map_slices,
)
from cardsift.llm.words import expand_run_lengths, lengths_to_offsets, text_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 64
MIN_SCORE = 0.4

# Large enough to amortize interpreter overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024


class LanguageModel(NamedTuple):
    """A network and its languages in label order. ``languages`` is empty if there was no labelled text."""

    languages: tuple[str, ...]
    network: gru.Network


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded windows, a mask of their non-padding bytes, and each window's source text index."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    text_indices, window_positions = expand_run_lengths(-(-sizes // WINDOW_BYTES))
    text_mask = (
        np.arange(WINDOW_BYTES)
        < (sizes[text_indices] - WINDOW_BYTES * window_positions)[:, None]
    )
    windows = np.full(text_mask.shape, ord(" "), np.uint8)
    windows[text_mask] = data
    return windows.T, text_mask.T, text_indices


def fit_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_documents: int = 50_000,
    n_units: int = 8,
    n_updates: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a bounded sample of documents.

    Each language's documents are hashed into ``per_language`` buckets. One document per bucket, up to
    ``max_documents`` in total, contributes an excerpt of about three windows from a random offset. ``doc_id`` is
    only used to seed the sampling, so the model is independent of the partitioning.

    Rows with no language or no letters are skipped. Eight units per direction can distinguish a handful of
    languages; increase ``n_units`` and ``n_updates`` for more.
    """
    labelled_docs = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        clean_text("text"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
    )
    # Vary the length: if it were fixed, only non-ASCII languages would have padded windows, leaking the label.
    excerpt_chars = 3 * WINDOW_BYTES - F.pmod(F.hash("draw"), F.lit(WINDOW_BYTES))
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = (
        labelled_docs.withColumn("text", F.substring("text", start, excerpt_chars))
        .groupBy("lang", F.pmod(F.xxhash64("draw"), F.lit(per_language)).alias("lot"))
        .agg(F.min_by("text", "draw").alias("text"))
        .orderBy("lot", "lang")
        .limit(max_documents)
        .toArrow()
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = gru.init_network(n_units, len(languages), rng)
    if len(languages) > 1:
        windows, text_mask, text_indices = _split_into_windows(
            sample["text"].combine_chunks()
        )
        network = gru.train(
            network, windows, text_mask, labels[text_indices], rng, n_updates
        )
    return LanguageModel(tuple(languages), network)


def _predict_window_batches(
    model: LanguageModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the probabilities, text mask and text indices of each window batch, skipping texts with no letters."""
    if not model.languages:
        return
    has_letter = pc.match_substring_regex(texts, r"\pL")
    windows, text_mask, text_indices = _split_into_windows(
        pc.if_else(has_letter, texts, pa.scalar("", texts.type))
    )
    for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        yield gru.predict_position_probabilities(
            model.network, windows[:, batch]
        ), text_mask[:, batch], text_indices[batch]


def _predict_languages(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's most likely language, its mean probability, and the mean probabilities of all languages."""
    sums = np.zeros((len(texts), 1 + len(model.languages)))
    for probabilities, text_mask, text_indices in _predict_window_batches(model, texts):
        np.add.at(
            sums[:, 1:],
            text_indices,
            (probabilities * text_mask[:, None]).sum(axis=0).T,
        )
    means = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
    return (
        np.array([UNDETERMINED, *model.languages], object)[means.argmax(axis=1)],
        means.max(axis=1),
        means[:, 1:],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score``, and all ``probabilities`` for each input row.

    Texts that are null, empty or have no letters are labelled ``und`` with a score of 0, as are all texts if the
    model has no languages. Ties are broken by language sort order. Duplicate rows and null ids get no
    special handling.
    """

    def predict_batch(batch: pa.RecordBatch) -> dict:
        predictions, scores, means = _predict_languages(model, batch["text"])
        offsets = pa.array(
            np.arange(batch.num_rows + 1) * len(model.languages), pa.int32()
        )
        keys = pa.array(model.languages * batch.num_rows, pa.string())
        probabilities = pa.MapArray.from_arrays(offsets, keys, pa.array(means.ravel()))
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": predictions,
            "score": scores,
            "probabilities": probabilities,
        }

    schema = (
        "doc_id long, lang_pred string, score double, probabilities map<string, double>"
    )
    return map_slices(select_id_and_text(docs), predict_batch, schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    allowed_languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents in ``allowed_languages`` (default: any) scoring at least ``min_score``, with all columns.

    Each row is evaluated on its own text in the task that reads it, so there is no shuffle, and duplicate rows and
    null ids get no special handling. Undetermined texts, including null and empty ones, are always dropped.
    """
    languages = [
        lang
        for lang in (
            model.languages if allowed_languages is None else allowed_languages
        )
        if lang != UNDETERMINED
    ]

    def passes_filter(texts: pa.Array) -> np.ndarray:
        predictions, scores, _ = _predict_languages(model, texts)
        return np.isin(predictions, languages) & (scores >= min_score)

    return filter_by_text(docs, passes_filter)


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return same-language spans as ``doc_id``, ``start``, ``end`` (UTF-8 byte offsets, end exclusive) and ``lang``.

    The spans cover each text without gaps. Undetermined texts have no spans.
    """

    def extract_spans(batch: pa.RecordBatch) -> dict:
        sizes = np.zeros(batch.num_rows, np.int64)
        label_batches = [np.zeros(0, np.int32)]
        for probabilities, text_mask, text_indices in _predict_window_batches(
            model, batch["text"]
        ):
            np.add.at(sizes, text_indices, text_mask.sum(axis=0))
            label_batches.append(
                probabilities.argmax(axis=1).T[text_mask.T].astype(np.int32)
            )
        byte_labels = np.concatenate(label_batches)
        offsets = lengths_to_offsets(sizes)
        boundaries = np.union1d(np.flatnonzero(np.diff(byte_labels)) + 1, offsets)
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": boundaries[:-1] - offsets[row_indices],
            "end": boundaries[1:] - offsets[row_indices],
            "lang": pa.array(model.languages, pa.string()).take(
                byte_labels[boundaries[:-1]]
            ),
        }

    return map_slices(
        select_id_and_text(docs),
        extract_spans,
        "doc_id long, start long, end long, lang string",
    )
