"""Queries that run the text operators on a data directory's ``documents``, ``pages`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.llm.decontamination import flag_contamination
from cardsift.llm.jaccard_join import build_index, find_similar_components
from cardsift.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from cardsift.llm.main_text import extract_main_text
from cardsift.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from cardsift.llm.piece_model import load_piece_model
from cardsift.llm.quality import fit_language_profiles, evaluate_quality
from cardsift.llm.sharding import assign_shards
from cardsift.llm.shingles import Similarity
from cardsift.llm.tokenization import encode
from cardsift.llm.url_filter import ALLOW, BLOCK, filter_urls
from cardsift.runtime import create_local_dataframe
from cardsift.sources.tables import table_path

N_SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=4, percent=85)
URL_RULES = (
    {"action": ALLOW, "host": "com", "path": "/"},
    {"action": BLOCK, "host": "example.com", "path": "/en/"},
    {"action": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"action": BLOCK, "host": "net", "path": "/es/"},
    {"action": BLOCK, "host": "net", "path": "/fr/"},
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding the holdout set."""
    return fit_language_model(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_corpus_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using profiles fitted on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by size in bytes.

    ``grown_shard`` is null because adding a shard would redistribute rows across all shards.
    """
    manifest = assign_shards(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, directly or through an alias."""
    rules = create_local_dataframe(
        spark, URL_RULES, StructType.fromDDL("action string, host string, path string")
    )
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using 85% Jaccard similarity of four-word shingles."""
    return find_similar_components(
        build_index(
            read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing most of a benchmark item or a long excerpt from one, and identify the item."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode(
        read_corpus_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts and a digest for the four core PII kinds, plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )
