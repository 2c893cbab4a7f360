"""Tests for training from CSV files and exporting feature tables with learned one-hot category columns."""

from pathlib import Path

import pytest
from cardsift.queries.features import export_learned_features
from cardsift.queries.training import train_from_csv_handover
from cardsift.runtime import create_local_dataframe
from cardsift.schema import FEATURE_ROW_SCHEMA, FEATURES, NUMERICS
from tests.awkward import make_transaction
from tests.support import collect_records, write_tables


def write_split_file(base_dir, kind, filename, lines):
    path = Path(base_dir, kind, "split_name=train", filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(FEATURES) if kind == "features" else "is_fraud", *lines])
        + "\n"
    )


def test_exports_one_column_per_learned_category(spark, tmp_path):
    categories = ["travel", "Travel", "a.`b ", "", None]
    train_rows = [
        make_transaction(i, category=category, amt=float(i), is_fraud=int(i < 2))
        for i, category in enumerate(categories)
    ]
    holdout_rows = [
        make_transaction(0, category="unseen", amt=None, gender="U"),
        make_transaction(1, category="Travel", amt=2.0),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        card_txns=train_rows + train_rows[:1],
        holdout_txns=holdout_rows,
    )
    summary = {
        row[:2]: row[2:]
        for row in export_learned_features(spark, data_dir, str(tmp_path)).collect()
    }
    assert len(summary) == 2 * 12
    assert [summary["card_txns", position] for position in range(8, 12)] == [
        ("category_", "bigint", 5, 1 / 3, 0.0),
        ("category_Travel", "bigint", 5, 0.0, 0.5),
        ("category_a.`b ", "bigint", 5, 1 / 3, 0.0),
        ("category_travel", "bigint", 5, 0.0, 0.5),
    ]
    assert summary["card_txns", 0] == (
        "amt",
        "double",
        5,
        pytest.approx(2**-0.5),
        pytest.approx(-1.5 * 2**-0.5),
    )
    assert summary["holdout_txns", 0] == ("amt", "double", 1, 0.0, None)
    assert summary["holdout_txns", 1][:3] == ("gender", "bigint", 1)
    assert summary["holdout_txns", 9] == ("category_Travel", "bigint", 2, 1.0, 0.0)
    assert spark.read.parquet(str(tmp_path / "signature")).count() == 12
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
