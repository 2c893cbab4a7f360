"""Evaluate document quality by comparing character and word distributions with language profiles.

`fit_language_profiles` counts character classes and words per language over a whole corpus. `evaluate_quality`
computes the Jensen-Shannon distance from each document's two histograms to the nearest profile. Sampling
noise alone puts a short text far from every profile, so each check requires a minimum length and adjusts
its threshold for the expected sampling divergence.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import clean_text, select_id_and_text, map_slices
from cardsift.llm.words import (
    Words,
    code_points,
    span_hashes,
    split_words,
    text_bytes,
    word_windows,
)
from cardsift.operators.arrays import hash_uint64

CHARACTER_CLASSES = (
    "space",
    "symbol",
    "prose mark",
    "other mark",
    "digit",
    "upper",
    "lower",
    "uncased",
    "other",
)
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PROSE_MARKS = ".,;:'\"-()"

# Classes for all remaining characters, keyed by Unicode general category or its first letter.
_CLASS_BY_CATEGORY = {
    "Lu": "upper",
    "Ll": "lower",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "other mark",
    "S": "other mark",
}

REPEAT_WINDOW = 8
MAX_LANGUAGES = 1000
_COUNTING_SLICE_BYTES = 4 * 2**20


class LanguageProfile(NamedTuple):
    """Character class and word distributions of a language. The last ``word_shares`` entry covers all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distance limits range from 0 to 1, apply to long texts and are relaxed for shorter ones."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.27
    min_chars_for_class_test: int = 100
    max_word_distance: float = 0.25
    min_words_for_word_test: int = 30


def _classify_character(character: str) -> int:
    for members, name in (
        (SPACES, "space"),
        (SYMBOLS, "symbol"),
        (PROSE_MARKS, "prose mark"),
    ):
        if character in members:
            return CHARACTER_CLASSES.index(name)
    category = unicodedata.category(character)
    return CHARACTER_CLASSES.index(
        _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(category[0], "other")
    )


def _histograms(bins: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute one histogram per consecutive segment of ``bins``, with segment lengths given by ``sizes``."""
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += bins
    return np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(-1, n_bins)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    char_codes = code_points(text_bytes(texts)[0])
    unique_codes = np.union1d(np.arange(128), char_codes[char_codes >= 128])
    class_lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
    class_lookup[unique_codes] = [
        _classify_character(chr(code)) for code in unique_codes
    ]
    return _histograms(
        class_lookup.take(char_codes),
        pc.utf8_length(texts).to_numpy(),
        len(CHARACTER_CLASSES),
    )


def _count_features(batch: pa.RecordBatch) -> dict:
    """Count character classes and lowercased words per language in a batch."""
    tables = []
    for lang in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        words = np.unique(
            split_words(pc.utf8_lower(texts)).hashes().view(np.int64),
            return_counts=True,
        )
        classes = np.arange(len(CHARACTER_CLASSES)), _count_character_classes(
            texts
        ).sum(axis=0)
        for is_word, (features, counts) in ((True, words), (False, classes)):
            constant_columns = {
                "lang": pa.repeat(lang, len(counts)),
                "is_word": pa.repeat(is_word, len(counts)),
            }
            tables.append(
                pa.table({**constant_columns, "feature": features, "n": counts})
            )
    table = pa.concat_tables(tables)
    return {name: table[name].combine_chunks() for name in table.column_names}


def fit_language_profiles(
    docs: DataFrame, n_common_words: int = 24, min_words: int = 1000
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` value from exact counts over the ``text`` column.

    A language's common words are its most frequent words with a relative frequency of at least 0.1%, with ties
    broken by hash. Rows with no language or no words are skipped, as are languages with under ``min_words`` words.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\S"))
    labelled_docs = labelled_docs.select(
        F.col("lang").cast("string"), clean_text("text")
    )
    schema = "lang string NOT NULL, is_word boolean, feature long, n long"
    counts = map_slices(labelled_docs, _count_features, schema, _COUNTING_SLICE_BYTES)
    counts = counts.groupBy("lang", "is_word", "feature").agg(F.sum("n").alias("n"))
    totals = (
        counts.groupBy("lang")
        .agg(F.expr("sum(if(is_word, n, 0)) AS n_words"))
        .limit(MAX_LANGUAGES + 1)
    )
    frequent_features = counts.join(F.broadcast(totals), "lang").filter(
        "NOT is_word OR 1000 * n >= n_words"
    )
    language_stats = frequent_features.groupBy("lang", "n_words").agg(
        F.expr(
            "sort_array(collect_list(if(is_word, NULL, struct(feature, n)))).n AS class_counts"
        ),
        F.expr(
            "sort_array(collect_list(if(is_word, array(n, feature), NULL)), false) AS words"
        ),
    )
    rows = sorted(language_stats.collect())
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    profiles = []
    for lang, n_words, class_counts, words in rows:
        if n_words >= min_words:
            word_counts, hashes = (
                np.array(words[:n_common_words], np.int64).reshape(-1, 2).T.copy()
            )
            word_shares = np.append(word_counts, n_words - word_counts.sum()) / n_words
            profiles.append(
                LanguageProfile(
                    lang,
                    np.divide(class_counts, sum(class_counts)),
                    hashes,
                    word_shares,
                )
            )
    return profiles


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance, from 0 to 1, between each row of counts and the expected distribution."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _exceeds_distance_limit(
    distance: np.ndarray,
    limit: float,
    sample_size: np.ndarray,
    n_bins: np.ndarray | int,
) -> np.ndarray:
    """Return whether each distance exceeds the limit after adjusting for the expected sampling divergence."""
    sampling_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
    return distance**2 > limit**2 + sampling_divergence


def _compute_profile_distances(
    texts: pa.Array, class_counts: np.ndarray, profiles: Sequence[LanguageProfile]
) -> np.ndarray:
    """Return distances with shape (profiles, 2, texts). Axis 1 holds the character class and word distances."""
    words = split_words(pc.utf8_lower(texts))
    vocabulary = np.unique(
        np.concatenate([profile.common_words for profile in profiles])
    )
    bins = pc.index_in(
        pa.array(words.hashes().view(np.int64)), pa.array(vocabulary)
    ).fill_null(len(vocabulary))
    word_counts = _histograms(bins.to_numpy(), words.counts, len(vocabulary) + 1)
    distances = np.empty((len(profiles), 2, len(texts)))
    for profile_distances, profile in zip(distances, profiles):
        common_counts = word_counts[
            :, np.searchsorted(vocabulary, profile.common_words)
        ]
        profile_distances[0] = jensen_shannon_distance(
            class_counts, profile.class_shares
        )
        profile_distances[1] = jensen_shannon_distance(
            np.c_[common_counts, words.counts - common_counts.sum(axis=1)],
            profile.word_shares,
        )
    return distances


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.text_offsets, starts, side="right") - 1
    _, first_indices = np.unique(
        span_hashes(words.data, starts, ends) ^ hash_uint64(text_indices),
        return_index=True,
    )
    return np.bincount(
        np.delete(text_indices, first_indices), minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    text_indices, window_starts, hashes = word_windows(words, REPEAT_WINDOW)
    keys = hashes ^ hash_uint64(text_indices)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    is_repeated = pc.is_in(pa.array(keys), pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )
    newly_covered = np.minimum(
        np.diff(window_starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_indices[is_repeated], newly_covered, len(words.counts)
    ).astype(np.int64)


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return quality metrics over the full ``text`` and a ``kept`` flag for each input row.

    ``base_failed`` marks texts that are too short or too repetitive, including null and empty texts, which have
    no words. Other texts are kept unless their ``class_distance`` or ``word_distance`` to the nearest profile,
    ``reference_lang``, is too large. Ties go to the first profile. These three columns are null if the text has
    no words or no profiles are given, in which case only the base rules apply. Duplicate rows and null ids
    are evaluated like any other row.
    """

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        class_counts = _count_character_classes(batch["text"])
        n_words = words.counts
        n_chars = class_counts.sum(axis=1)
        n_repeat_words = _count_repeated_words(words)
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        result = {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "word_chars": n_chars - class_counts[:, CHARACTER_CLASSES.index("space")],
            "n_symbols": class_counts[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": _count_duplicate_lines(words),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed,
        }
        if not profiles:
            return result | dict.fromkeys(
                ("reference_lang", "class_distance", "word_distance"),
                [None] * len(batch),
            )
        distances = _compute_profile_distances(batch["text"], class_counts, profiles)
        nearest = np.square(distances).sum(axis=1).argmin(axis=0)
        class_distance, word_distance = distances[nearest, :, np.arange(len(batch))].T
        n_word_bins = np.array([len(profile.word_shares) for profile in profiles])[
            nearest
        ]
        is_class_outlier = _exceeds_distance_limit(
            class_distance, rules.max_class_distance, n_chars, len(CHARACTER_CLASSES)
        )
        is_word_outlier = _exceeds_distance_limit(
            word_distance, rules.max_word_distance, n_words, n_word_bins
        )
        result["kept"] &= ~(
            is_class_outlier & (n_chars >= rules.min_chars_for_class_test)
        )
        result["kept"] &= ~(
            is_word_outlier & (n_words >= rules.min_words_for_word_test)
        )
        nearest_langs = np.array([profile.lang for profile in profiles], object)[
            nearest
        ]
        metrics = {
            "reference_lang": nearest_langs,
            "class_distance": class_distance,
            "word_distance": word_distance,
        }
        return result | {
            name: pa.array(values, mask=n_words == 0)
            for name, values in metrics.items()
        }

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, reference_lang string, class_distance double, word_distance double"
    )
    return map_slices(select_id_and_text(docs), evaluate_batch, schema)
