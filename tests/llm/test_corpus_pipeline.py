"""End-to-end tests of the five pipeline stages on a synthetic corpus with one case per stage, plus edge cases."""

import pytest

import corpus_pipeline
from cardsift.llm.piece_model import load_piece_model
from cardsift.llm.tokenization import decode
from cardsift.runtime import materialize
from tests.llm.corpus import SYLLABLES, generate_text, table, with_conflicting_columns

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    languages = list(SYLLABLES)
    clean = {
        doc_id: generate_text(doc_id, 150, languages[doc_id % 2])
        for doc_id in range(20)
    } | {20: generate_text(20, 15_000)}
    rows = [
        (doc_id, text, languages[doc_id % 2], "web", len(text))
        for doc_id, text in clean.items()
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "12 34 !!"),
        (40, clean[0] + " one more"),
        (41, clean[1]),
        rows[2],
    ]
    rows += [
        (50, f"{generate_text(50, 100)} {BENCHMARK_ITEM}"),
        (60, f"{generate_text(60, 50)} someone@example.org"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, COLUMNS), "score", "size", "coverage", "spans", "ids"
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [
        sorted([*clean, 2, 40, 41, 50, 60]),
        [*clean, 50, 60],
        [*clean, 60],
        [*clean, 60],
    ]
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    decoded = decode(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), load_piece_model()
    )
    assert dict(decoded.collect()) == {**clean, 60: f"{generate_text(60, 50)} [EMAIL]"}


def test_empty_corpus_produces_no_tokens(spark, data_dir):
    table(spark, [], COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
