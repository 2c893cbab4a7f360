"""Tests for scratch storage, lookup joins and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cardsift import runtime
from cardsift.functions.values import double, format_percent, text
from cardsift.operators.lookup import join_lookup
from cardsift.schema import BIGINT, RAW_SCHEMA, STRING, conform_to_schema, struct
from cardsift.sources import versioned
from cardsift.sources.versioned import VersionedTable
from tests.awkward import make_transaction
from tests.support import assert_same_rows, get_executed_plan, collect_records

KEY_VALUE_SCHEMA = struct(key=BIGINT, value=STRING)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    def create_scratch_file(_=None):
        return Path(
            runtime.materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )

    existing_path = create_scratch_file()
    with runtime.temporary_scratch(spark):
        scoped_paths = [
            create_scratch_file(),
            *runtime.map_concurrently(spark, create_scratch_file, range(2)),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert (
        existing_path.exists()
        and create_scratch_file().exists()
        and not any(path.exists() for path in scoped_paths)
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_sql_literals_round_trip(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    strings = ["it's", "back\\slash\\", "é\n"]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(double, numbers), *map(text, strings))
            .first()
        )
        == numbers + strings
    )


def test_format_percent_rounds_half_up(spark):
    fractions = [(1, 16), (23, 2000), (1, 2001), (1, 1), (2**61, 2**62)]
    row = (
        spark.range(1)
        .selectExpr(
            *(format_percent(str(count), str(total)) for count, total in fractions)
        )
        .first()
    )
    assert list(row) == ["6.3%", "1.2%", "0.0%", "100.0%", "50.0%"]


def test_conform_to_schema_widens_numeric_types_and_rejects_other_mismatches(spark):
    df = runtime.create_local_dataframe(spark, [make_transaction(1)], RAW_SCHEMA)
    assert (
        conform_to_schema(df.withColumn("zip", df.zip.cast("int")), RAW_SCHEMA).dtypes
        == df.dtypes
    )
    with pytest.raises(ValueError, match="lacks required columns: amt"):
        conform_to_schema(df.drop("amt"), RAW_SCHEMA)
    with pytest.raises(ValueError, match="amt is string"):
        conform_to_schema(df.withColumn("amt", df.amt.cast("string")), RAW_SCHEMA)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, how):
    df = spark.range(300, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, id, 7) AS key"
    )
    lookup_df = spark.range(0, 100).selectExpr("id AS key", "string(id) AS value")
    salted_df = join_lookup(df, lookup_df, ["key"], how, broadcast_bytes=100)
    assert "lane" in get_executed_plan(salted_df)
    assert_same_rows(
        collect_records(salted_df), collect_records(df.join(lookup_df, "key", how))
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), KEY_VALUE_SCHEMA, ["key"])


def pairs(spark, *rows):
    return runtime.create_local_dataframe(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
        KEY_VALUE_SCHEMA,
    )


@pytest.mark.parametrize(
    "plainly_small_bytes", [0, 10**9], ids=["keys measured", "left to Spark"]
)
def test_upsert_replaces_all_rows_for_matching_keys_only(
    spark, table, monkeypatch, plainly_small_bytes
):
    monkeypatch.setattr(versioned, "_PLAINLY_SMALL_BYTES", plainly_small_bytes)
    assert table.read().collect() == []
    table.replace(pairs(spark, (1, "a"), (1, "b"), (2, "c")))
    snapshot_df = table.read()
    table.upsert(pairs(spark, (1, "d"), (3, "e")))
    table.upsert(pairs(spark, (3, "f"), (3, "g")))
    assert sorted(table.read().collect()) == [(1, "d"), (2, "c"), (3, "f"), (3, "g")]
    assert sorted(
        table.read(pairs(spark, (1, ""), (1, ""), (2, ""), (9, ""))).collect()
    ) == [(1, "d"), (2, "c")]
    assert snapshot_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(pairs(spark, (1, "a")), "first")
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), 'x') AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, "second")
    assert table.read().collect() == [(1, "a")]
    assert table.has("first") and not table.has("second")
    table.upsert(pairs(spark, (2, "b")))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_tags_and_obsolete_folders(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "UPSERTS_BETWEEN_SNAPSHOTS", 2)
    monkeypatch.setattr(versioned, "_WRITES_PER_SERIES", 3)
    for i in range(4):
        table.upsert(pairs(spark, (0, str(i)), (i + 1, "new")), f"batch{i}")
    assert sorted(table.read().collect()) == [
        (0, "3"),
        *((key, "new") for key in range(1, 5)),
    ]
    assert [Path(folder).exists() for folder in table.obsolete_folders()][:2] == [
        True
    ] * 2
    assert table.has("batch0") and table.last_tag() == "batch3"


def test_small_upserts_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "UPSERTS_BETWEEN_SNAPSHOTS", 2)
    table.replace(spark.range(20_000).selectExpr("id AS key", "string(id) AS value"))
    for key in range(4):
        table.upsert(pairs(spark, (key, "new")))
    assert table.obsolete_folders() == [] and table.read().count() == 20_000
