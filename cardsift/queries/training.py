"""Queries for fitting, tuning, registering and deploying models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cardsift.functions.values import text
from cardsift.models.growing import grow_forest
from cardsift.models.logistic import fit_logistic
from cardsift.models.registry import Registry, ServingRecord
from cardsift.models.scoring import score, score_features
from cardsift.models.store import ModelStore
from cardsift.models.tuning import (
    Candidate,
    best_candidate,
    complete_rows,
    search_forest,
    search_logistic,
)
from cardsift.models.versions import Model, find_latest_version
from cardsift.operators.dedup import drop_duplicate_rows
from cardsift.operators.evaluation import OUTCOME_COUNTS, OUTCOMES
from cardsift.operators.scaling import Scaler
from cardsift.operators.splitting import with_fold
from cardsift.plans import experiments
from cardsift.plans.daily import run_daily
from cardsift.plans.handover import Handover
from cardsift.plans.inference import write_scores
from cardsift.plans.ingest import RawZone
from cardsift.plans.prepare import ProcessedZone
from cardsift.plans.train import train
from cardsift.queries.inputs import copy_registry
from cardsift.runtime import create_local_dataframe, new_scratch_folder, utc_now
from cardsift.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURES,
    INT,
    LABEL,
    NUMERICS,
    STRING,
    struct,
)
from cardsift.sources.tables import read_with_inferred_schema, read_table

logger = logging.getLogger(__name__)

FAMILIES = ("logistic", "forest")
SERVED_NAMES = ("main", *FAMILIES, "spare")

_COUNTS = dict.fromkeys(OUTCOMES, BIGINT)


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Fit logistic regression on the training split, save it, and return its 23 coefficients.

    The model rejects raw transactions unless it is saved with the ``scaler`` used to build the features.
    """
    fit = fit_logistic(_read_split(spark, data_dir, "train"))
    _save_model(spark, fit.model, scaler, out)
    coefficients = {
        **dict(zip(FEATURES, fit.model.weights)),
        "intercept": fit.model.intercept,
    }
    rows = [
        {
            "term": term,
            "coefficient": value,
            "n_rows": fit.n_rows,
            "objective": fit.objective,
        }
        for term, value in coefficients.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        struct(term=STRING, coefficient=DOUBLE, n_rows=BIGINT, objective=DOUBLE),
    )


def logistic_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training split and score the validation split."""
    return _score_validation_split(
        spark, data_dir, fit_logistic(_read_split(spark, data_dir, "train")).model
    )


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated recall for the six logistic regression hyperparameter combinations."""
    candidates = search_logistic(with_fold(_read_split(spark, data_dir, "train")))
    return _build_grid_results(spark, candidates, c_value=DOUBLE, max_iter=INT).drop(
        "n_rows", "mean_accuracy"
    )


def forest_model_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Fit a random forest (50 trees, max depth 10) on the training split, save it, and return the saved nodes.

    The model rejects raw transactions unless it is saved with the ``scaler`` used to build the features.
    """
    forest = grow_forest(
        _read_split(spark, data_dir, "train"), n_trees=50, max_depth=10
    )
    return _save_model(spark, forest, scaler, out).nodes_of(forest.family)


def forest_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (100 trees, max depth 10) on the training split and score the validation split."""
    return _score_validation_split(
        spark,
        data_dir,
        grow_forest(_read_split(spark, data_dir, "train"), n_trees=100, max_depth=10),
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated recall and accuracy for the four random forest hyperparameter combinations."""
    return _build_grid_results(
        spark,
        search_forest(with_fold(_read_split(spark, data_dir, "train"))),
        max_depth=INT,
        n_trees=INT,
    )


def cv_resample_inside_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated recall on the training export, oversampling within each fold to avoid data leakage."""
    return experiments.cross_validate_without_leaks(
        read_table(spark, data_dir, "card_txns")
    )


def smote_effect_on_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout results for logistic regression trained with and without SMOTE."""
    return experiments.effect_of_balancing(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "holdout_txns"),
    )


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month of the training and holdout data with a model retrained on all earlier data."""
    return experiments.backtest_retraining(
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "holdout_txns"),
    )


def train_and_register(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune both model families on the processed zone, register the better model, and return both runs."""
    registry = copy_registry(
        spark, data_dir, out or new_scratch_folder(spark, "training")
    )
    runs_df = train(
        read_with_inferred_schema(spark, data_dir, "feature_rows"),
        _load_feature_scaler(spark, data_dir),
        registry,
    )
    return runs_df.drop("run_id")


def train_from_csv_handover(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Prepare the training export, write it as CSV, then train and register a model using only those files."""
    folder = out or new_scratch_folder(spark, "handover")
    processed_zone = ProcessedZone(spark, f"{folder}/processed")
    handover = Handover(spark, f"{folder}/handover")
    processed_zone.prepare(read_with_inferred_schema(spark, data_dir, "card_txns"))
    handover.write(*processed_zone.training_data())

    registry = copy_registry(spark, data_dir, folder)
    runs_df = train(*handover.training_data(), registry)
    scalers_df = registry.store.models.read().selectExpr("model_id AS run_id", "scaler")
    ordered_scaler_expr = f"array({', '.join(f'filter(scaler, entry -> entry.feature = {text(name)})[0]' for name in NUMERICS)})"
    return runs_df.join(scalers_df, "run_id").selectExpr(
        "run_no",
        "family",
        *(f"{size}L AS n_{split}" for split, size in handover.split_sizes().items()),
        "n_val_frauds",
        "best_params",
        "cv_recall",
        *OUTCOMES,
        "val_recall",
        "is_best",
        "model_version",
        f"{ordered_scaler_expr}.mean AS scaler_means",
        f"{ordered_scaler_expr}.scale AS scaler_scales",
    )


def register_best_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register the best run of every finished training job that has no version yet, and return those runs."""
    return copy_registry(
        spark, data_dir, out or new_scratch_folder(spark, "training")
    ).register_best_runs()


def deploy_latest_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deploy the highest registered model version and return the serving record."""
    serving_record = ServingRecord(spark, out or new_scratch_folder(spark, "serving"))
    return serving_record.deploy_newest(read_table(spark, data_dir, "model_versions"))


def serve_named_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register all versions as ``main`` and by family, then deploy each model and evaluate it on the holdout set."""
    folder = out or new_scratch_folder(spark, "named-models")
    runs_df, versions_df = (
        read_table(spark, data_dir, name)
        for name in ("training_runs", "model_versions")
    )
    registries = {
        name: Registry(spark, f"{folder}/registry", name) for name in SERVED_NAMES
    }
    for (family,) in runs_df.select("family").distinct().collect():
        experiment_registry = Registry(
            spark, f"{folder}/registry", "main", f"{family}-search"
        )
        experiment_registry.log_runs(runs_df.filter(F.col("family") == family))
    registries["main"].register_models(versions_df)
    for family in FAMILIES:
        registries[family].register_models(
            versions_df.filter(F.col("family") == family)
        )

    records = [ServingRecord(spark, f"{folder}/serving", name) for name in SERVED_NAMES]
    deployed = [
        record
        for record in records
        if record.deploy_newest(registries[record.model_name].servable()).count()
    ]
    holdout_df = read_table(spark, data_dir, "holdout_txns")
    outcome_dfs = [
        score(holdout_df, record.load_for_tables()).selectExpr(
            f"{text(record.model_name)} AS model_name", *OUTCOME_COUNTS
        )
        for record in deployed
    ]
    skipped = [
        {"model_name": record.model_name}
        for record in records
        if record not in deployed
    ]
    model_outcomes_df = reduce(
        DataFrame.union,
        outcome_dfs,
        create_local_dataframe(spark, skipped, struct(model_name=STRING, **_COUNTS)),
    )
    run_log_df = registries["main"].run_log.read()
    run_experiments_df = run_log_df.select("run_id", "experiment").join(
        run_log_df.groupBy("experiment").count(), "experiment"
    )
    summary_df = model_outcomes_df.join(
        records[0].table.read(), "model_name", "left"
    ).join(run_experiments_df, "run_id", "left")
    deploy_status_expr = "if(model_version IS NULL, 'skipped', 'deployed') AS outcome"
    return summary_df.selectExpr(
        "model_name",
        deploy_status_expr,
        "model_version",
        "run_id",
        "experiment",
        "count AS n_experiment_runs",
        *OUTCOMES,
    )


def daily_ingest_prepare_train(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run today's pipeline from archive ingestion to model registration and return a one-row summary."""
    folder = out or new_scratch_folder(spark, "daily")
    raw_zone = RawZone(spark, f"{folder}/raw")
    raw_zone.start_from(read_table(spark, data_dir, "raw_files"))
    return run_daily(
        read_table(spark, data_dir, "dataset_archives"),
        raw_zone,
        ProcessedZone(spark, f"{folder}/processed"),
        copy_registry(spark, data_dir, folder),
        f"{folder}/progress",
        utc_now().date(),
    )


def retrain_and_score_holdout(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Prepare the training export, train, register and deploy a model, then use it to score the holdout set."""
    folder = out or new_scratch_folder(spark, "life-cycle")
    processed_zone = ProcessedZone(spark, f"{folder}/processed")
    processed_zone.prepare(read_with_inferred_schema(spark, data_dir, "card_txns"))
    registry = copy_registry(spark, data_dir, folder)
    train(*processed_zone.training_data(), registry)
    serving_record = ServingRecord(spark, f"{folder}/serving")
    serving_record.deploy_newest(registry.servable())
    scored_df = write_scores(
        drop_duplicate_rows(read_table(spark, data_dir, "holdout_txns")),
        serving_record.load_for_tables(),
        folder,
    )
    return scored_df.selectExpr(
        "row_idx", "actual", "model_version", "probability", "predicted"
    )


def _read_split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return complete_rows(read_table(spark, data_dir, "feature_rows"), name)


def _load_feature_scaler(spark: SparkSession, data_dir: str) -> Scaler | None:
    """Return the served model's scaler, if any. Feature rows are stored without one and are assumed to match it."""
    served_version = find_latest_version(read_table(spark, data_dir, "model_versions"))
    if served_version is None:
        logger.warning(
            "Nothing tells how the feature rows were scaled, so the new models will refuse raw transactions"
        )
        return None
    logger.warning(
        "The feature rows are taken to be on the scale of version %d, whose scaler is saved",
        served_version.number,
    )
    return served_version.own_scaler


def _save_model(
    spark: SparkSession, model: Model, scaler: Scaler | None, out: str | None
) -> ModelStore:
    """Save a model using its family name as the model ID."""
    store = ModelStore(spark, out or new_scratch_folder(spark, "fitted"))
    store.save({model.family: model}, scaler)
    return store


def _score_validation_split(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    scored_df = score_features(_read_split(spark, data_dir, "val"), model)
    return scored_df.selectExpr("line_no", LABEL, "probability", "predicted")


def _build_grid_results(
    spark: SparkSession, candidates: Sequence[Candidate], **setting_types: DataType
) -> DataFrame:
    best = best_candidate(candidates)
    rows = [
        {
            "setting_no": setting_no,
            **candidate.setting._asdict(),
            "n_rows": sum(fold.n_rows for fold in candidate.folds),
            "fold_recalls": [fold.recall for fold in candidate.folds],
            "mean_recall": candidate.mean_recall,
            "mean_accuracy": candidate.mean_accuracy,
            "is_best": candidate is best,
        }
        for setting_no, candidate in enumerate(candidates, start=1)
    ]
    schema = struct(
        setting_no=INT,
        **setting_types,
        n_rows=BIGINT,
        fold_recalls=ArrayType(DOUBLE),
        mean_recall=DOUBLE,
        mean_accuracy=DOUBLE,
        is_best=BOOLEAN,
    )
    return create_local_dataframe(spark, rows, schema)
