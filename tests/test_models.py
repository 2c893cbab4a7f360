"""Tests for fitting and tuning both model families."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from cardsift.models import logistic
from cardsift.models.logistic import LogisticProblem, fit_logistic, fit_logistic_models
from cardsift.models.scoring import score_features
from cardsift.runtime import create_local_dataframe
from cardsift.schema import FEATURE_ROW_SCHEMA, FEATURES
from cardsift.sources.tables import read_table
from tests.awkward import feature_row
from tests.support import to_feature_matrix, get_executed_plan, collect_records


def feature_rows(spark, rows):
    return create_local_dataframe(spark, rows, FEATURE_ROW_SCHEMA)


def compute_objective_and_gradient(rows, coefficients, c):
    signed_features = np.column_stack([to_feature_matrix(rows), np.ones(len(rows))]) * [
        [2 * row["is_fraud"] - 1] for row in rows
    ]
    margins = signed_features @ coefficients
    objective = coefficients @ coefficients / 2 + c * np.logaddexp(0, -margins).sum()
    return (
        objective,
        coefficients - c * np.exp(-np.logaddexp(0, margins)) @ signed_features,
    )


def fit_mllib_coefficients(df, c):
    """Minimise the same objective with MLlib, modelling the penalised intercept as a column of ones.

    MLlib ignores constant columns, so every other row is negated and its label flipped, which preserves its loss.
    """
    signed_df = df.selectExpr("*", "1 - 2 * pmod(line_no, 2) AS side").selectExpr(
        *(f"side * {name} AS {name}" for name in FEATURES),
        "side",
        "if(side = 1, is_fraud, 1 - is_fraud) AS label",
    )
    train_df = VectorAssembler(
        inputCols=[*FEATURES, "side"], outputCol="features"
    ).transform(signed_df)
    estimator = LogisticRegression(
        regParam=1 / (c * df.count()),
        standardization=False,
        fitIntercept=False,
        tol=1e-12,
    )
    return estimator.setMaxIter(500).fit(train_df).coefficients.toArray()


def compute_recall_and_fpr(rows, predictions):
    is_fraud = np.array([row["is_fraud"] == 1 for row in rows])
    return np.mean(np.asarray(predictions)[is_fraud]), np.mean(
        np.asarray(predictions)[~is_fraud]
    )


def test_logistic_fit_converges_on_separable_data_with_outliers(spark):
    rows = [feature_row(i, amt=float(i - 30), is_fraud=int(i > 30)) for i in range(60)]
    rows += [
        feature_row(100, amt=1e6, is_fraud=1),
        feature_row(101, zip=-1e5, is_fraud=0, category_home=40),
    ]
    fit = fit_logistic(feature_rows(spark, rows), c=1000.0)
    objective, gradient = compute_objective_and_gradient(
        rows, np.array([*fit.model.weights, fit.model.intercept]), 1000.0
    )
    assert gradient @ gradient / 2 < 1e-4 * objective


def test_batched_fit_with_distributed_aggregation_matches_standalone_fit(
    spark, monkeypatch
):
    df = feature_rows(spark, map(feature_row, range(300)))
    standalone_fit = fit_logistic(df.filter("line_no % 3 != 1"), c=0.1)
    monkeypatch.setattr(logistic, "DIRECT_SUM_TASKS", 2)
    _, batched_fit, early_stopped_fit = fit_logistic_models(
        df.repartition(5),
        [
            LogisticProblem(),
            LogisticProblem(0.1, parts=(0, 2)),
            LogisticProblem(0.1, 1, (0, 2)),
        ],
        "line_no % 3",
    )
    assert batched_fit.model.weights == pytest.approx(standalone_fit.model.weights)
    assert early_stopped_fit.objective > batched_fit.objective


def test_logistic_fit_truncates_input_lineage(spark, monkeypatch):
    plans, original_sum_over = [], logistic._sum_over

    def sum_over_spy(blocks_df, *args):
        plans.append(get_executed_plan(blocks_df))
        return original_sum_over(blocks_df, *args)

    monkeypatch.setattr(logistic, "_sum_over", sum_over_spy)
    df = feature_rows(spark, map(feature_row, range(100)))
    assert fit_logistic(df.union(df).repartition(3), max_iter=1).n_rows == 200
    assert len(plans) == 2 and not any(
        "Union" in plan or "Exchange" in plan for plan in plans
    )


def test_logistic_fit_requires_both_classes(spark):
    for rows in ([], [feature_row(i, is_fraud=1) for i in range(5)]):
        with pytest.raises(ValueError, match="both classes"):
            fit_logistic(feature_rows(spark, rows))


def get_node_depths(nodes):
    """Return the depth of each node, asserting that every node is reached from a root exactly once."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    depths = {}
    stack = [(key, 0) for key in nodes_by_key if key[1] == 0]
    while stack:
        key, depth = stack.pop()
        assert key not in depths
        depths[key], node = depth, nodes_by_key[key]
        is_leaf = node["fraud_share"] is not None
        assert all(
            (node[name] is None) == is_leaf
            for name in ("feature", "threshold", "left_no", "right_no")
        )
        stack += (
            []
            if is_leaf
            else [((key[0], node[side]), depth + 1) for side in ("left_no", "right_no")]
        )
    assert depths.keys() == nodes_by_key.keys()
    return depths
