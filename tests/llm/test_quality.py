"""Test quality metrics against a Python reference, and quality filtering on synthetic low-quality text."""

import random
from collections import Counter

import numpy as np
import pytest

from cardsift.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from cardsift.llm.queries import document_quality, read_corpus_table
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 300, lang), lang)
    for doc_id in range(10)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def references(spark):
    unusable_rows = [
        (None, "unlabelled", None),
        (1, None, "ghost"),
        (2, "too few words", "rare"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, LABELLED_DOCUMENTS + unusable_rows, DOCUMENT_COLUMNS), "n"
    )
    return fit_language_profiles(docs_df, n_common_words=5)


def compute_reference_metrics(text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in content
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark, references):
    rng, fragments = random.Random(2), [
        "a ",
        "A ",
        "a ",
        "é#\t",
        "\n",
        "\r\n",
        "\xa0",
        "😀<>",
        "one long word " * 3,
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_COLUMNS), "kept", "n_words"
    )
    assert [row[:7] for row in evaluate_quality(docs_df, references).collect()] == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    ]


def test_language_profiles_store_exact_top_word_frequencies(references):
    assert [profile.lang for profile in references] == ["north", "south"]
    word_counts = Counter(
        word
        for _, text, lang in LABELLED_DOCUMENTS
        if lang == "south"
        for word in text.split()
    )
    expected = [count / word_counts.total() for _, count in word_counts.most_common(5)]
    assert references[1].word_shares == pytest.approx([*expected, 1 - sum(expected)])


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_rejects_divergent_text_unless_sample_is_too_small(spark, references):
    clean_text = generate_text(50, 200, "south")
    rare_words = [word for word in clean_text.split() if len(word) > 3]
    texts = [
        clean_text,
        generate_text(51, 25),
        clean_text.upper(),
        " ".join(rare_words),
        " ".join(rare_words[:25]),
        clean_text + " 12345" * 3,
    ]
    rows = evaluate_quality(make_documents(spark, texts), references).collect()
    assert [row.kept for row in rows] == [True, True, False, False, True, True]
    assert not any(row.base_failed for row in rows) and [
        row.reference_lang for row in rows[:2]
    ] == ["south", "north"]


def test_falls_back_to_base_rules_without_language_profiles(spark):
    empty_df = make_documents(spark, [])
    assert (
        fit_language_profiles(empty_df)
        == []
        == evaluate_quality(empty_df, []).collect()
    )
    rows = evaluate_quality(
        make_documents(spark, [generate_text(1, 20), generate_text(1, 19)]), []
    ).collect()
    assert [(row.kept, row.word_distance) for row in rows] == [
        (True, None),
        (False, None),
    ]


def test_quality_filter_agrees_with_sample_labels(spark, small_dir):
    labelled_df = document_quality(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "labels"), "doc_id"
    )
    base_passed_df = labelled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    retention_rates = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
