"""Tests for scoring and reporting behaviour not fully covered by the DuckDB reference queries."""

import numpy as np
import pytest

from cardsift.models.scoring import compare_versions, score_as_of
from cardsift.operators import boxes, evaluation
from cardsift.operators.profiling import profile_by_month
from cardsift.queries import (
    features,
    quality,
    reporting,
    reporting_sql,
    scoring,
    scoring_sql,
)
from cardsift.queries.inputs_sql import DAY, SCORED_HOLDOUT
from cardsift.sources.tables import read_table
from tests.awkward import (
    MALFORMED_BODIES,
    make_logistic_version,
    make_score_request,
    make_transaction,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_sql,
    write_tables,
)

VIEWS = {
    "confusion_matrix": reporting_sql.CONFUSION_MATRIX,
    "predicted_label_share": reporting_sql.LABEL_DISTRIBUTION,
    "amount_box_stats": reporting_sql.BOX_STATISTICS,
    "fraud_by_category": reporting_sql.FRAUD_BY_CATEGORY,
}


def test_report_writes_a_table_for_each_chart(spark, awkward_dir, tmp_path):
    reporting.batch_inference_report(spark, awkward_dir, str(tmp_path))
    for name, query in VIEWS.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), awkward_dir, query)
    assert {"street", "actual", "predicted"} <= set(
        spark.read.parquet(str(tmp_path / "scored")).columns
    )


def test_batch_score_handles_extreme_amounts(spark, tmp_path):
    rows = [
        make_transaction(1, amt=-1.7e308),
        make_transaction(2, amt=1.7e308, zip=-(2**63)),
    ]
    data_dir = write_tables(
        tmp_path, holdout_txns=rows, model_versions=[make_logistic_version(1)]
    )
    assert [
        row["probability"]
        for row in collect_records(scoring.batch_score(spark, data_dir), "row_idx")
    ] == [0.0, 1.0]


def test_empty_registry_fails_batch_scoring_but_not_as_of_scoring_or_comparison(
    spark, tmp_path
):
    tables = {
        "holdout_txns": [make_transaction(1)],
        "score_requests": [make_score_request(1)],
        "model_versions": [],
    }
    data_dir = write_tables(tmp_path, **tables)
    with pytest.raises(LookupError):
        scoring.batch_score(spark, data_dir)
    assert scoring.score_as_of_version(spark, data_dir).collect() == [
        (1, None, None, None)
    ]
    assert scoring.compare_model_versions(spark, data_dir).collect() == []


def test_registry_too_large_for_one_task_is_processed_in_groups(spark, awkward_dir):
    versions_df = read_table(spark, awkward_dir, "model_versions")
    comparison_df = compare_versions(
        read_table(spark, awkward_dir, "holdout_txns"), versions_df, nodes_per_group=10
    )
    assert_matches_sql(comparison_df, awkward_dir, scoring_sql.VERSION_COMPARISON)
    scored_df = score_as_of(
        read_table(spark, awkward_dir, "score_requests").distinct(),
        versions_df,
        nodes_per_group=10,
    )
    predictions_df = scored_df.select(
        "request_id", "model_version", "probability", "predicted"
    )
    assert_matches_sql(predictions_df, awkward_dir, scoring_sql.SCORES_AS_OF_REQUEST)


def test_rescoring_is_idempotent(spark, awkward_dir, tmp_path):
    scoring.rescore_after_deploy(spark, awkward_dir, str(tmp_path))
    rerun_df = scoring.rescore_after_deploy(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_dir, scoring_sql.RESCORED_HOLDOUT)


def test_invalid_requests_and_payloads_are_quarantined_with_their_content(
    spark, awkward_dir, tmp_path
):
    validation_df = quality.validate_requests(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "requests" / "is_valid=false"))
    assert (
        "amt" in quarantined_df.columns
        and quarantined_df.count() == validation_df.filter("NOT is_valid").count() > 0
    )
    features.enforce_payload_schema(spark, awkward_dir, str(tmp_path))
    malformed_payloads = collect_records(
        spark.read.parquet(str(tmp_path / "malformed_payloads")), "payload_id"
    )
    assert [row["body"] for row in malformed_payloads] == MALFORMED_BODIES


def test_threshold_sweep_cutoffs_are_exclusive(spark):
    cutoffs = np.arange(101) / 100
    probabilities = np.concatenate(
        [cutoffs, np.nextafter(cutoffs, 0), np.nextafter(cutoffs, 1)]
    )
    scored_df = spark.createDataFrame(
        [(value, 1) for value in probabilities.tolist()],
        "probability double, is_fraud int",
    )
    sweep = collect_records(evaluation.sweep_thresholds(scored_df), "cutoff_percent")
    assert [row["tp"] for row in sweep] == [
        (probabilities > cutoff).sum() for cutoff in cutoffs[1:100]
    ]


def test_box_statistics_on_edge_case_distributions(spark):
    rng = np.random.default_rng(4)
    groups = {
        "one row": [5.0],
        "whisker inside the box": [0.0, 0.0, 0.0, 100.0],
        "on the fence": [0.1, 0.1, 0.2, 0.3, 0.6],
        "one narrow band": 100 + rng.random(500) * 1e-6,
        "many magnitudes": rng.choice([-1, 1], 500) * 10.0 ** rng.uniform(-20, 20, 500),
        "one amount dominates": [*[9.99] * 400, *rng.uniform(0, 50, 300)],
    }
    rows = [(name, float(amt)) for name in groups for amt in groups[name]]
    df = spark.createDataFrame(rows, "name string, amt double")
    for stats in boxes.compute_box_statistics(df, ["name"]).collect():
        amounts = np.array(groups.pop(stats.name))
        q1, median, q3 = np.quantile(amounts, [0.25, 0.5, 0.75])
        inliers = amounts[np.abs(amounts - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9]
        whiskers = min(q1, inliers.min()), max(q3, inliers.max())
        expected = (
            len(amounts),
            q1,
            median,
            q3,
            *whiskers,
            len(amounts) - len(inliers),
        )
        assert stats[1:] == pytest.approx(expected, rel=1e-12, abs=0)
    assert not groups


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""SELECT category, predicted_label, list(amt) AS amounts
                    FROM ({SCORED_HOLDOUT}) WHERE category IS NOT NULL GROUP BY ALL"""
    reference_rows = run_sql(data_dir, query).to_pylist()
    groups = {
        (row["category"], row["predicted_label"]): row["amounts"]
        for row in reference_rows
    }
    for stats in reporting.approx_amount_box_stats(spark, data_dir).collect():
        amounts = np.array(groups.pop(stats[:2]))
        assert (stats.n_rows, stats.min_amt, stats.max_amt) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for name, quantile in boxes.QUARTILES.items():
            tolerance = 0.001 * len(amounts) + 1
            assert (
                (amounts < stats[name]).sum() - tolerance
                <= quantile * len(amounts)
                <= (amounts <= stats[name]).sum() + tolerance
            )
    assert not groups


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_monthly_profile_is_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        SELECT date_trunc('month', {DAY})::DATE AS month_start, count(*) AS n_rows,
               count(*) FILTER (is_fraud = 1) AS n_fraud, count(DISTINCT trans_num) AS approx_transactions,
               count(DISTINCT cc_num) AS approx_cards, count(DISTINCT merchant) AS approx_merchants
        FROM card_txns GROUP BY ALL"""
    assert_matches_sql(quality.approx_monthly_profile(spark, data_dir), data_dir, query)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "0L AS unix_time",
        "0 AS is_fraud",
        "md5(string(id)) AS trans_num",
        "id % 20000 AS cc_num",
        "string(id % 840) AS merchant",
    )
    profile_df = profile_by_month(df).drop("n_rows")
    assert profile_df.first()[2:] == pytest.approx((200_000, 20_000, 840), rel=0.05)
    assert_same_rows(
        collect_records(profile_by_month(df.union(df).repartition(3)).drop("n_rows")),
        collect_records(profile_df),
    )
