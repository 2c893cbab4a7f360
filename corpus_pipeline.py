"""Five-stage pipeline from raw documents to token IDs. Each stage reads the previous stage's Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.decontamination import drop_contaminated
from cardsift.llm.jaccard_join import drop_near_duplicates
from cardsift.llm.language_id import filter_by_language
from cardsift.llm.personal_data import redact_personal_data
from cardsift.llm.piece_model import load_piece_model
from cardsift.llm.queries import fit_corpus_language_model, read_corpus_table
from cardsift.llm.shingles import Similarity
from cardsift.llm.tokenization import encode
from cardsift.runtime import new_scratch_folder, temporary_scratch
from cardsift.sources.tables import publish

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, since each batch is copied in off-heap memory."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no clearly identified language."""
    _use_small_batches(spark)
    return filter_by_language(docs, fit_corpus_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping one row with each cluster's lowest ID."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a ``benchmark`` item from ``sf_dir`` or contain most of one in any order."""
    _use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No documents are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs, verified by a round-trip decode."""
    _use_small_batches(spark)
    return encode(docs, load_piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is written under the stage name in ``out``, which defaults to a new scratch directory
    under the shared directory.
    """
    output_dir = out or new_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scratch(spark):
            docs = publish(stage(spark, docs, sf_dir), output_dir, name)
    return docs
