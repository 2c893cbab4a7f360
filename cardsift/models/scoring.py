"""Model scoring. Models are sent to the executors; only a forest too large to load requires a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.encoding import (
    DECISION_THRESHOLD,
    predicted_class,
    predicted_label,
)
from cardsift.functions.validity import HAS_ALL_FEATURES, IS_LABELLED, IS_SCORABLE
from cardsift.functions.values import all_finite
from cardsift.models.forest import NODES_PER_GROUP, StoredForest, predict_by_block_join
from cardsift.models.versions import Model, ModelVersion, iter_version_groups
from cardsift.operators.arrays import to_matrix
from cardsift.operators.evaluation import METRICS, OUTCOME_COUNTS, OUTCOMES
from cardsift.operators.features import encode_for_serving, build_serving_expressions
from cardsift.operators.scaling import Scaler
from cardsift.schema import FEATURES, LABEL, NUMERICS
from cardsift.sources.payloads import build_row_feature_expressions

_OUTCOME_SUMS = tuple(f"coalesce(sum({name}), 0) AS {name}" for name in OUTCOMES)


def score(transactions_df: DataFrame, version: ModelVersion) -> DataFrame:
    """Add ``probability``, ``predicted`` and ``predicted_label`` to raw batch or streaming transactions.

    All three are null for rows with a non-finite numeric feature.
    """
    columns = transactions_df.columns
    is_scorable = all_finite(name for name in NUMERICS if name in columns)
    return _apply_model(
        version.model,
        transactions_df,
        build_serving_expressions(columns, version.scaler),
        is_scorable,
    )


def score_features(features_df: DataFrame, model: Model) -> DataFrame:
    """Add the same columns as ``score`` to rows that already contain the 22 features."""
    return _apply_model(
        model, features_df, {name: name for name in FEATURES}, HAS_ALL_FEATURES
    )


def score_as_of(
    requests_df: DataFrame,
    versions_df: DataFrame,
    nodes_per_group: int = NODES_PER_GROUP,
) -> DataFrame:
    """Score each request with the highest ``model_version`` that existed at its ``requested_at``.

    The version history is short, so a CASE expression on the timestamp replaces an as-of join.
    """
    history = sorted(
        versions_df.selectExpr("model_version", "string(created_at)").collect(),
        reverse=True,
    )
    if not history:
        unversioned_df = requests_df.selectExpr("*", "bigint(NULL) AS model_version")
        return _with_prediction(unversioned_df, F.expr("double(NULL)"), "false")
    when_clauses = " ".join(
        f"WHEN requested_at >= TIMESTAMP_NTZ '{created_at}' THEN {number}L"
        for number, created_at in history
    )
    versioned_df = requests_df.selectExpr(
        "*", f"CASE {when_clauses} END AS model_version"
    )
    unscaled = [
        F.expr(value)
        for value in build_serving_expressions(
            requests_df.columns, Scaler.identity()
        ).values()
    ]

    def score_group(group: list[ModelVersion]) -> DataFrame:
        # Requests that predate every version are routed to the latest version's group and get a null probability.
        version_numbers = ", ".join(f"{version.number}L" for version in group)
        group_df = versioned_df.filter(
            f"coalesce(model_version, {history[0].model_version}L) IN ({version_numbers})"
        )
        if isinstance(group[0].model, StoredForest):
            features = build_serving_expressions(requests_df.columns, group[0].scaler)
            return _apply_model(
                group[0].model,
                group_df,
                features,
                f"{IS_SCORABLE} AND model_version IS NOT NULL",
            )
        return _with_prediction(
            group_df, _probability_by_version(group, unscaled), IS_SCORABLE
        )

    return reduce(
        DataFrame.unionByName,
        map(score_group, iter_version_groups(versions_df, nodes_per_group)),
    )


def score_payloads(payloads_df: DataFrame, model: Model) -> DataFrame:
    """Return each parsed payload's ``outcome`` and, if ``ok``, its ``predictions`` in row order and ``n_fraud``."""
    exploded_df = payloads_df.selectExpr(
        "payload_id",
        "is_well_formed",
        "places",
        "posexplode_outer(if(is_well_formed, cells, NULL)) AS (row_no, row)",
    )
    features = [
        f"{value} AS {name}" for name, value in build_row_feature_expressions().items()
    ]
    scored_df = score_features(
        exploded_df.selectExpr("payload_id", "is_well_formed", "row_no", *features),
        model,
    )
    # A payload's rows stay in the task that read it; only the much smaller aggregated response is shuffled.
    responses_df = scored_df.groupBy("payload_id", "is_well_formed").agg(
        F.expr(
            "sort_array(collect_list(nvl2(row_no, struct(row_no, predicted), NULL))).predicted AS predictions"
        )
    )
    outcome = """CASE WHEN NOT is_well_formed THEN 'malformed'
                      WHEN exists(predictions, predicted -> predicted IS NULL) THEN 'incomplete'
                      ELSE 'ok' END"""
    return responses_df.selectExpr("*", f"{outcome} AS outcome").selectExpr(
        "payload_id",
        "outcome",
        "if(outcome = 'ok', predictions, NULL) AS predictions",
        "if(outcome = 'ok', size(array_remove(predictions, 0)), NULL) AS n_fraud",
    )


def compare_versions(
    transactions_df: DataFrame,
    versions_df: DataFrame,
    nodes_per_group: int = NODES_PER_GROUP,
) -> DataFrame:
    """Evaluate every version on the same rows. ``is_best`` marks the earliest with the highest recall above 0."""
    valid_df = transactions_df.filter(f"{IS_SCORABLE} AND {IS_LABELLED}")
    features_df = encode_for_serving(valid_df, Scaler.identity(), [LABEL])
    counts_df = versions_df.selectExpr(
        "model_version AS model_no", "family", *(f"0L AS {name}" for name in OUTCOMES)
    )
    for group in iter_version_groups(versions_df, nodes_per_group):
        if isinstance(group[0].model, StoredForest):
            group_counts_df = score(valid_df, group[0]).selectExpr(
                f"{group[0].number}L AS model_no", *OUTCOME_COUNTS
            )
        else:
            group_counts_df = _count_outcomes_per_partition(
                features_df,
                {version.number: (version, 0) for version in group},
                part="0",
            )
        counts_df = counts_df.unionByName(group_counts_df, allowMissingColumns=True)
    by_version = counts_df.groupBy(F.expr("model_no AS model_version"))
    totals_df = by_version.agg(*map(F.expr, ("max(family) AS family", *_OUTCOME_SUMS)))
    is_best = "recall > 0 AND row_number() OVER (ORDER BY recall DESC, model_version) = 1 AS is_best"
    return totals_df.selectExpr("*", *METRICS).selectExpr("*", is_best)


def count_outcomes(
    features_df: DataFrame, trials: Sequence[tuple[Model, int]], part: str = "0"
) -> DataFrame:
    """Evaluate multiple models in one pass, each on the rows whose ``part`` matches its split ID.

    The result has ``model_no`` (the index in ``trials``) and the four confusion matrix counts. A forest too
    large to load gets a separate pass, shared by all its pruned variants.
    """
    in_memory_trials = {
        model_no: trial
        for model_no, trial in enumerate(trials)
        if not isinstance(trial[0], StoredForest)
    }
    count_dfs = (
        [_count_outcomes_per_partition(features_df, in_memory_trials, part)]
        if in_memory_trials
        else []
    )
    variants_by_forest = defaultdict(dict)
    for model_no, (model, split_id) in enumerate(trials):
        if model_no not in in_memory_trials:
            variants_by_forest[id(model.nodes), split_id][model_no] = model
    for (_, split_id), variants in variants_by_forest.items():
        count_dfs.append(
            _count_outcomes_by_join(
                features_df.filter(f"int({part}) = {split_id}"), variants
            )
        )
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("model_no")
        .agg(*map(F.expr, _OUTCOME_SUMS))
    )


def _count_outcomes_by_join(
    df: DataFrame, variants: Mapping[int, StoredForest]
) -> DataFrame:
    valid_df = df.filter(f"{IS_LABELLED} AND {HAS_ALL_FEATURES}")
    scored_df = predict_by_block_join(
        list(variants.values()), valid_df, LABEL, {name: name for name in FEATURES}
    )
    stack_args = ", ".join(
        f"{model_no}L, {column}"
        for model_no, column in zip(variants, scored_df.columns[1:])
    )
    unpivoted_df = scored_df.selectExpr(
        f"tag AS {LABEL}",
        f"stack({len(variants)}, {stack_args}) AS (model_no, probability)",
    )
    predictions_df = unpivoted_df.selectExpr("*", f"{predicted_class()} AS predicted")
    return predictions_df.groupBy("model_no").agg(*map(F.expr, OUTCOME_COUNTS))


def _count_outcomes_per_partition(
    df: DataFrame, trials: Mapping[int, tuple[Model | ModelVersion, int]], part: str
) -> DataFrame:
    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        confusion_counts = np.zeros((len(trials), 4), np.int64)
        for batch in batches:
            features, actual, split_ids = (
                to_matrix(batch.columns[2:]),
                batch[LABEL].to_numpy(),
                batch["part"].to_numpy(),
            )
            for i, (model, split_id) in enumerate(trials.values()):
                in_split = split_ids == split_id
                predicted = model.probabilities(features[in_split]) > DECISION_THRESHOLD
                confusion_counts[i] += np.bincount(
                    2 * actual[in_split] + predicted, minlength=4
                )
        outcomes = {
            name: confusion_counts[:, 2 * actual + predicted]
            for name, (actual, predicted) in OUTCOMES.items()
        }
        yield pa.record_batch({"model_no": list(trials), **outcomes})

    schema = ", ".join(f"{name} bigint" for name in ("model_no", *OUTCOMES))
    return df.selectExpr(LABEL, f"int({part}) AS part", *FEATURES).mapInArrow(
        evaluate_partition, schema
    )


def _probability_by_version(
    versions: Sequence[ModelVersion], unscaled: Sequence[Column]
) -> Column:
    @F.arrow_udf("double")
    def version_probability(*columns: pa.Array) -> pa.Array:
        has_version = columns[0].is_valid().to_numpy(zero_copy_only=False)
        version_numbers = columns[0].fill_null(0).to_numpy()
        features = to_matrix(columns[1:])
        probability = np.zeros(len(version_numbers))
        for version in versions:
            matches_version = version_numbers == version.number
            if matches_version.any():
                probability[matches_version] = version.probabilities(
                    features[matches_version]
                )
        return pa.array(probability, mask=~has_version)

    return version_probability(F.expr("model_version"), *unscaled)


def _apply_model(
    model: Model, df: DataFrame, features: Mapping[str, str], is_scorable: str
) -> DataFrame:
    if isinstance(model, StoredForest):
        return _with_prediction(
            model.with_probability(df, features), F.col("probability"), is_scorable
        )
    return _with_prediction(df, model.probability(features), is_scorable)


def _with_prediction(df: DataFrame, probability: Column, is_scorable: str) -> DataFrame:
    # As in evaluate_once, explode stops Spark from inlining the model expression into each downstream filter.
    scored_df = df.withColumn(
        "probability", F.explode(F.array(F.when(F.expr(is_scorable), probability)))
    )
    return scored_df.selectExpr(
        "*",
        f"{predicted_class()} AS predicted",
        f"{predicted_label(predicted_class())} AS predicted_label",
    )
