"""Tests for leakage-free cross-validation, the effect of SMOTE oversampling, and backtesting."""

from datetime import date

from cardsift.queries import training
from cardsift.queries.inputs_sql import TRAINABLE
from tests.awkward import DAY, JULY_SECONDS, make_transaction
from tests.support import collect_records, run_sql, write_tables


def test_cross_validation_resamples_within_folds_and_detects_fraud(spark, large_dir):
    folds = collect_records(training.cv_resample_inside_folds(spark, large_dir), "fold")
    expected = run_sql(
        large_dir,
        f"""SELECT fold, count(*) AS n_rows, sum(is_fraud) AS n_frauds,
                   sum(sum(1 - 2 * is_fraud)) OVER () - sum(1 - 2 * is_fraud) AS n_synthetic
            FROM (SELECT is_fraud, 3 * (row_number() OVER (PARTITION BY is_fraud ORDER BY row_idx) - 1)
                                   // count(*) OVER (PARTITION BY is_fraud) AS fold
                  FROM (SELECT DISTINCT * FROM card_txns WHERE {TRAINABLE}))
            GROUP BY fold ORDER BY fold""",
    ).to_pylist()
    for fold, expected_counts in zip(folds, expected, strict=True):
        assert {name: fold[name] for name in expected_counts} == expected_counts
        assert fold["recall"] == fold["tp"] / fold["n_frauds"] >= 0.55
        assert fold["fp"] <= 0.2 * (fold["n_rows"] - fold["n_frauds"])


def test_smote_improves_recall_on_later_transactions(spark, large_dir):
    balanced, baseline = collect_records(
        training.smote_effect_on_recall(spark, large_dir), "variant"
    )
    labels = run_sql(large_dir, f"SELECT DISTINCT * FROM card_txns WHERE {TRAINABLE}")[
        "is_fraud"
    ].to_pylist()
    assert (baseline["n_train"], balanced["n_train"]) == (
        len(labels),
        2 * labels.count(0),
    )
    assert balanced["recall"] >= 0.55 and balanced["recall"] > baseline["recall"]
    assert all(
        row["fp"] <= 0.2 * (row["fp"] + row["tn"]) for row in (baseline, balanced)
    )


def test_backtest_trains_only_on_prior_months(spark, tmp_path):
    def make_month_txns(month_offset, txn_ids, **overrides):
        return [
            make_transaction(
                txn_id,
                unix_time=JULY_SECONDS + (31 * month_offset + 5) * DAY,
                **overrides,
            )
            for txn_id in txn_ids
        ]

    # May has too few fraud cases to train on. August simulates concept drift: fraud shifts to tiny amounts.
    history_rows = [
        *make_month_txns(-2, range(30)),
        *make_month_txns(-1, range(100, 200)),
        *make_month_txns(0, range(200, 250)),
    ]
    holdout_rows = [
        *make_month_txns(1, range(300), amt=0.01, is_fraud=1),
        *make_month_txns(1, range(10), amt=0.01, is_fraud=1),
    ]
    data_dir = write_tables(
        tmp_path,
        card_txns=[*history_rows, make_transaction(99, unix_time=None)],
        holdout_txns=holdout_rows,
    )
    may, june, july, august = (
        training.retrain_backtest(spark, data_dir).orderBy("month_start").collect()
    )
    assert may[:5] == (date(2024, 5, 1), "too_little_history", 0, 0, None)
    assert june[:5] == (date(2024, 6, 1), "too_little_history", 30, 6, None)
    assert july[:4] == (date(2024, 7, 1), "evaluated", 130, 26)
    assert (july.tp + july.fn, july.fp + july.tn) == (10, 40) and july.recall > 0.8
    assert august[:4] == (date(2024, 8, 1), "evaluated", 180, 36)
    assert (
        august.val_recall > 0.8 and august.tp + august.fn == 300 and august.recall < 0.1
    )
