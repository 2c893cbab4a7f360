"""Tests for model training, registration, deployment and the end-to-end daily pipeline."""

import json
import logging
from datetime import date

import pytest
from cardsift.models.scoring import score, score_features
from cardsift.operators.evaluation import metrics
from cardsift.queries import training
from cardsift.runtime import create_local_dataframe
from cardsift.schema import (
    ARCHIVE_SCHEMA,
    FEATURE_ROW_SCHEMA,
    NODE_SCHEMA,
    VERSION_SCHEMA,
)
from cardsift.sources.tables import read_table
from tests.awkward import make_logistic_version
from tests.support import collect_records


def export_servable_versions(registry):
    """Return the servable versions as rows in the registry's exchange format, with each forest's nodes sorted."""
    models_df, nodes_df = registry.servable()
    rows = collect_records(
        models_df.select(*VERSION_SCHEMA.names[:-1]), "model_version"
    )
    for row in rows:
        version_nodes_df = nodes_df.filter(
            nodes_df.model_version == row["model_version"]
        )
        row["nodes"] = collect_records(
            version_nodes_df.select(*NODE_SCHEMA.names), "tree_no", "node_no"
        )
    return rows


def assert_detects_fraud(metrics):
    assert metrics.tp + metrics.fn >= 100
    assert metrics.tp >= 0.55 * (metrics.tp + metrics.fn) and metrics.fp <= 0.2 * (
        metrics.fp + metrics.tn
    )


def test_both_tuned_model_families_detect_fraud_with_few_false_positives(
    spark, large_dir
):
    for run in training.train_and_register(spark, large_dir).collect():
        assert_detects_fraud(run)


def test_retrained_model_detects_fraud_in_holdout(spark, large_dir):
    scores_df = training.retrain_and_score_holdout(spark, large_dir)
    assert_detects_fraud(
        metrics(scores_df.withColumnRenamed("actual", "is_fraud")).first()
    )


def test_daily_pipeline_on_sample_archives(spark, small_dir):
    summary = training.daily_ingest_prepare_train(spark, small_dir).first()
    assert (
        summary.n_records
        > summary.n_distinct
        > summary.n_usable
        == summary.n_train + summary.n_val + summary.n_test
    )
    assert summary.n_train == summary.n_usable * 6 // 10
    assert summary.best_val_recall >= 0.55 and summary.model_version is not None
