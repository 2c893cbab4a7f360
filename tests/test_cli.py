"""End-to-end CLI tests, from file ingestion to prediction."""

from pathlib import Path

import pytest

from cardsift import cli
from cardsift.schema import OBJECT_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA
from tests.awkward import (
    to_csv,
    make_score_request,
    make_stored_object,
    make_transaction,
    make_zip,
)
from tests.support import write_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the printed table's rows."""

    def run_command(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


def test_pipeline_from_csv_export_to_predictions(run, tmp_path):
    rows = [make_transaction(i) for i in range(150)]
    (tmp_path / "export.csv").write_text(
        to_csv([*rows, make_transaction(999, zip="none")])
    )
    assert run(
        "prepare --transactions @export.csv --csv single-line --processed @processed"
    ) == [["150", "150", "150", "90", "30", "30", "54"]]
    assert ["train", "1", "72"] in run("export --processed @processed --out @handover")
    training_runs = run("train --processed @processed --registry @registry")
    assert [row[1] for row in training_runs] == ["logistic", "forest"]
    assert (
        run(
            "train --processed @handover --handover --registry @registry --model-name b --experiment e"
        )
        == training_runs
    )
    assert (
        run("deploy --registry @registry --serving @serving --model-name unknown") == []
    )
    assert run("register --registry @registry") == []
    assert run("deploy --registry @registry --serving @serving")[0][0] == "1"

    feature_args = "--gender F --zip 1 --lat 40 --long -75 --city-pop 900 --merch-lat 40 --merch-long -75 --category home"
    predictions = [
        run(f"predict --serving @serving --amt {amt} {feature_args}")[0][0]
        for amt in (900, 5, -5)
    ]
    assert predictions == ["Fraud", "Not Fraud", "Invalid"]

    write_rows(tmp_path / "feed" / "0.parquet", rows, RAW_SCHEMA)
    write_rows(
        tmp_path / "requests" / "0.parquet", [make_score_request(5)], REQUEST_SCHEMA
    )
    encoding_summary = run("encode --transactions @feed --holdout @feed --out @encoded")
    assert encoding_summary[0][:5] == ["holdout", "0", "amt", "double", "150"]
    (report,) = run("report --transactions @feed --serving @serving --out @report")
    assert ["Fraud", report[3]] in run(
        "score --transactions @feed --serving @serving --out @scores"
    )
    assert (
        run("stream-metrics --feed @feed --serving @serving --out @metrics")[0][2:]
        == report[4:]
    )
    assert (
        run("stream-alerts --feed @feed --serving @serving --out @alerts")[0][1]
        == report[3]
    )
    assert run("stream-answers --feed @requests --serving @serving --out @answers") == [
        ["1", "Fraud", "1"]
    ]
    assert run("stream-daily-fraud --feed @requests --serving @serving --out @daily")[
        0
    ][2:] == ["1", "1", "1.0"]


def test_ingests_source_files_into_tables(run, tmp_path):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "day.zip").write_bytes(
        make_zip(("train/a.csv", to_csv([make_transaction(1)])))
    )
    (tmp_path / "loose" / "train").mkdir(parents=True)
    (tmp_path / "loose" / "train" / "b.csv").write_text(
        to_csv([make_transaction(2), make_transaction(3)])
    )
    run("ingest --archives @downloads --zip-files --raw @raw")
    assert sorted(row[0] for row in run("land --files @loose --raw @raw")) == [
        "train/a.csv",
        "train/b.csv",
    ]
    assert sorted(row[3] for row in run("load --raw @raw --out @typed")) == ["1", "2"]
    assert run("merge --raw @raw --out @history") == [["inserted", "3"]]

    write_rows(
        tmp_path / "objects" / "0.parquet",
        [make_stored_object("a.csv", "zip\n1\n")],
        OBJECT_SCHEMA,
    )
    write_rows(
        tmp_path / "feed" / "0.parquet", [make_transaction(1, amt=2.0)] * 2, RAW_SCHEMA
    )
    assert run("stream-load --feed @objects --out @loaded") == [
        ["2024-07-01", "1", "1", "1", "0", "0"]
    ]
    assert run("stream-dedup --feed @feed --out @cleaned") == [["0", "1"]]
    assert run("stream-scaler --feed @feed --out @scaler")[0] == [
        "amt",
        "1",
        "2.0",
        "1.0",
    ]


def test_named_queries_write_parquet_output(spark, run, tiny_dir, tmp_path):
    assert (
        len(run(f"query --name confusion_matrix --data {tiny_dir} --out @results")) == 4
    )
    assert (
        spark.read.parquet(f"{tmp_path}/results/confusion_matrix/result").count() == 4
    )
    run(f"query --name scaler_fit --data {tiny_dir} --out @results")
    assert (
        spark.read.parquet(f"{tmp_path}/results/scaler_fit/tables/scaler").count() == 7
    )


def test_imported_model_versions_can_be_deployed(run, awkward_dir):
    source_args = f"--runs {awkward_dir}/training_runs.parquet --versions {awkward_dir}/model_versions.parquet"
    assert [row[0] for row in run(f"adopt {source_args} --registry @registry")] == [
        "10",
        "9",
        "3",
        "2",
    ]
    assert run("deploy --registry @registry --serving @serving") == [
        ["10", "registered-10", "forest"]
    ]


def test_missing_path_arguments_fail_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily", "--archives", "somewhere"])
    assert "--raw, --processed, --registry, --progress" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.QUERIES if f"| `{name}`" not in query_docs] == []
