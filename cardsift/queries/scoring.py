"""Queries for scoring transactions, requests and files with registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.validity import IS_SCORABLE
from cardsift.models import scoring
from cardsift.models.forest import ForestModel
from cardsift.models.versions import find_latest_version, get_latest_version
from cardsift.operators.dedup import deduplicate_by_key
from cardsift.operators.evaluation import IS_EVALUATED, metrics
from cardsift.plans.inference import ScoreTable, evaluate_files, write_scores
from cardsift.queries.inputs import load_served_model
from cardsift.runtime import create_local_dataframe, new_scratch_folder
from cardsift.schema import BIGINT, DOUBLE, INPUTS, INT, LABEL, STRING, struct
from cardsift.sources.csv_objects import filter_by_folder
from cardsift.sources.payloads import parse_payloads
from cardsift.sources.tables import read_table


def batch_score(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score every row of the holdout set with the served model, then write and return the results."""
    holdout_df = read_table(spark, data_dir, "holdout_txns")
    scored_df = write_scores(
        holdout_df,
        load_served_model(spark, data_dir),
        out or new_scratch_folder(spark, "scores"),
    )
    return scored_df.selectExpr(
        "row_idx",
        "trans_num",
        "category",
        "amt",
        "actual",
        "probability",
        "predicted",
        "predicted_label",
    )


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the latest random forest. The result is empty if no forest is registered."""
    schema = struct(
        row_idx=BIGINT, model_version=BIGINT, probability=DOUBLE, predicted=INT
    )
    forest = find_latest_version(
        read_table(spark, data_dir, "model_versions").filter(
            f"family = '{ForestModel.family}'"
        )
    )
    if forest is None:
        return create_local_dataframe(spark, [], schema)
    scored_df = scoring.score(
        read_table(spark, data_dir, "holdout_txns").filter(IS_SCORABLE), forest
    )
    return scored_df.selectExpr("*", f"{forest.number}L AS model_version").selectExpr(
        *schema.names
    )


def score_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with the latest model version as of its request time."""
    requests_df = deduplicate_by_key(
        read_table(spark, data_dir, "score_requests"),
        "requested_at",
        *INPUTS,
        key="request_id",
    )
    scored_df = scoring.score_as_of(
        requests_df, read_table(spark, data_dir, "model_versions")
    )
    return scored_df.selectExpr(
        "request_id", "model_version", "probability", "predicted"
    )


def score_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged request payload and score it with the served model."""
    parsed_df = parse_payloads(read_table(spark, data_dir, "serving_payloads"))
    return scoring.score_payloads(parsed_df, load_served_model(spark, data_dir).model)


def rescore_after_deploy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert holdout scores from the previous model version, if any, then the latest, and return the score table."""
    versions_df = read_table(spark, data_dir, "model_versions")
    current = get_latest_version(versions_df)
    previous = find_latest_version(
        versions_df.filter(f"model_version < {current.number}L")
    )
    score_table = ScoreTable(spark, out or new_scratch_folder(spark, "score-table"))
    for version in filter(None, (previous, current)):
        score_table.upsert(read_table(spark, data_dir, "holdout_txns"), version)
    return score_table.read()


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model version on the holdout set."""
    return scoring.compare_versions(
        read_table(spark, data_dir, "holdout_txns"),
        read_table(spark, data_dir, "model_versions"),
    )


def evaluate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model on each test file in the raw zone."""
    return evaluate_files(
        filter_by_folder(read_table(spark, data_dir, "raw_files"), "test"),
        load_served_model(spark, data_dir),
    )


def evaluate_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served model on the processed validation and test splits."""
    version = load_served_model(spark, data_dir)
    held_out_df = read_table(spark, data_dir, "feature_rows").filter(
        "split_name IN ('val', 'test')"
    )
    scored_df = scoring.score_features(held_out_df, version.model).selectExpr(
        "split_name", "line_no", LABEL, "predicted"
    )
    # Add a placeholder row with a null line_no per split so that empty splits are still reported.
    placeholders_df = create_local_dataframe(
        spark,
        [{"split_name": "val"}, {"split_name": "test"}],
        struct(split_name=STRING),
    )
    summary_exprs = [
        f"{version.number}L AS model_version",
        "count(line_no) AS n_rows",
        f"count(line_no) - count_if({IS_EVALUATED}) AS n_skipped",
    ]
    return metrics(
        scored_df.unionByName(placeholders_df, allowMissingColumns=True),
        ["split_name"],
        summary_exprs,
    )
