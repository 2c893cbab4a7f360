"""Inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.validity import IS_LABELLED, IS_SCORABLE
from cardsift.models.registry import Registry
from cardsift.models.scoring import score
from cardsift.models.versions import ModelVersion, get_latest_version
from cardsift.sources.tables import read_table


def load_served_model(spark: SparkSession, data_dir: str) -> ModelVersion:
    """Load the latest registered model version and its scaler."""
    return get_latest_version(read_table(spark, data_dir, "model_versions"))


def get_scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the latest model to score holdout rows whose seven numeric features are finite. Duplicates are kept."""
    return score(
        read_table(spark, data_dir, "holdout_txns").filter(IS_SCORABLE),
        load_served_model(spark, data_dir),
    )


def get_evaluated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored holdout rows that have a ground-truth label."""
    return get_scored_holdout(spark, data_dir).filter(IS_LABELLED)


def copy_registry(spark: SparkSession, data_dir: str, output_dir: str) -> Registry:
    """Create a registry under ``output_dir``, seeded with the training runs and model versions in ``data_dir``."""
    registry = Registry(spark, f"{output_dir}/registry")
    registry.start_from(
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "model_versions"),
    )
    return registry
