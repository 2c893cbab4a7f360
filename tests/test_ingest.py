"""Tests for the raw zone and the tables loaded from it. All archives, including the corrupt ones, are synthetic."""

import hashlib
import io
import os
import tracemalloc
import zipfile

import pytest

from cardsift.plans import ingest
from cardsift.plans.ingest import RawZone
from cardsift.plans.load import LandedTransactions, merge_into_history
from cardsift.queries.ingestion import ingest_archives
from cardsift.runtime import create_local_dataframe
from cardsift.schema import ARCHIVE_SCHEMA, OBJECT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cardsift.sources.csv_objects import check_headers, infer_types, parse_objects
from cardsift.sources.directories import read_directory
from cardsift.sources.parts import split_into_parts
from tests import awkward
from tests.awkward import archive, make_stored_object, make_transaction, make_zip
from tests.support import assert_same_rows, get_executed_plan, collect_records, run_sql


def objects(spark, *rows):
    return create_local_dataframe(spark, rows, OBJECT_SCHEMA)


def create_archives_df(spark, *rows):
    return create_local_dataframe(spark, rows, ARCHIVE_SCHEMA)


def read_zone_contents(zone):
    rows = collect_records(zone.objects(), "object_name", "part_no")
    contents = {}
    assert len(rows) == len({(row["object_name"], row["part_no"]) for row in rows})
    for row in rows:
        contents[row["object_name"]] = (
            contents.get(row["object_name"], b"") + row["file_bytes"]
        )
    return {name: content.decode() for name, content in contents.items()}


def test_ingesting_sample_archives_matches_sequential_extraction(spark, small_dir):
    existing_files = {
        row["object_name"]: row["file_bytes"]
        for row in run_sql(small_dir, "FROM raw_files").to_pylist()
    }
    expected_zone = {name: (content, None) for name, content in existing_files.items()}
    for row in run_sql(
        small_dir, "FROM dataset_archives ORDER BY fetched_at, archive_id"
    ).to_pylist():
        if zipfile.is_zipfile(content := io.BytesIO(row["zip_bytes"])):
            zip_file = zipfile.ZipFile(content)
            for entry in zip_file.infolist():
                if not entry.is_dir():
                    expected_zone[entry.filename.removeprefix("./")] = (
                        zip_file.read(entry),
                        row["archive_id"],
                    )
    expected = [
        {
            "object_name": name,
            "size_bytes": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
            "archive_id": archive_id,
            "outcome": (
                "kept"
                if archive_id is None
                else "replaced" if name in existing_files else "added"
            ),
        }
        for name, (content, archive_id) in expected_zone.items()
    ]
    assert_same_rows(collect_records(ingest_archives(spark, small_dir)), expected)


def test_ingest_is_idempotent_and_keeps_latest_member_by_time_id_and_position(
    spark, tmp_path
):
    zone = RawZone(spark, str(tmp_path))
    zone.start_from(
        objects(
            spark,
            make_stored_object("a", "stored", hours=99),
            make_stored_object("A", "other case"),
        )
    )
    non_file_entries = [("x/", ""), ("..", "")]
    archives = [
        archive(
            1,
            make_zip(("a", "member"), ("by time", "later"), ("by id", "lower")),
            hours=2,
        ),
        archive(
            2,
            make_zip(
                ("by id", "higher"),
                ("./x//../y", "first"),
                ("/x/y", "last"),
                *non_file_entries,
            ),
            hours=2,
        ),
        archive(3, make_zip(("by time", "earlier"), ("empty", "")), hours=1),
        archive(4, make_zip()),
    ]
    zone.ingest(create_archives_df(spark, *archives))
    listing = collect_records(zone.listing())
    for replayed_archives in (archives, archives[2:]):
        zone.ingest(create_archives_df(spark, *replayed_archives))
    assert_same_rows(collect_records(zone.listing()), listing)
    assert read_zone_contents(zone) == {
        "a": "member",
        "A": "other case",
        "by time": "later",
        "by id": "higher",
        "x/y": "last",
        "empty": "",
    }


@pytest.mark.parametrize("part_bytes", [2, 2**20])
def test_corrupt_archives_are_rejected_entirely(spark, tmp_path, part_bytes):
    valid_zip = make_zip(("first", "intact"), ("second", "original"))
    corrupt_zips = [
        None,
        b"",
        b"<html>Service unavailable</html>",
        valid_zip[:-10],
        valid_zip.replace(b"original", b"tampered"),
    ]
    zone = RawZone(spark, str(tmp_path))
    archives_df = create_archives_df(
        spark,
        *map(archive, range(5), corrupt_zips),
        archive(9, make_zip(("fine", "fine"))),
    )
    report_df = zone.ingest(archives_df, part_bytes)
    assert sorted(row.archive_id for row in report_df.collect()) == [0, 1, 2, 3, 4]
    assert read_zone_contents(zone) == {"fine": "fine"}


def test_ingest_skips_processed_archives_and_retries_failed_ones(
    spark, tmp_path, monkeypatch
):
    zone = RawZone(spark, str(tmp_path))
    unpacked_ids = []
    original_unpack = ingest.unpack_archives

    def unpack_spy(archives_df, part_bytes):
        unpacked_ids.append(sorted(row.archive_id for row in archives_df.collect()))
        return original_unpack(archives_df, part_bytes)

    monkeypatch.setattr(ingest, "unpack_archives", unpack_spy)
    zone.ingest(
        create_archives_df(
            spark, archive(1, make_zip(("a", "1"))), archive(2, b"cut off")
        )
    )
    zone.ingest(
        create_archives_df(
            spark, archive(1, make_zip(("a", "1"))), archive(2, make_zip(("b", "2")))
        )
    )
    assert unpacked_ids == [[1, 2], [2]] and read_zone_contents(zone) == {
        "a": "1",
        "b": "2",
    }


def test_multipart_objects_parse_like_whole_objects_without_shuffle(spark, tmp_path):
    edge_case_csv = '\ufeff"zip","str\net"\r\n\r\n1,"a\n""b""\n"\n\n\n\ufeff2,5" nail\n3,"open\n4,x\n\n\n\n\n'
    files = {
        row["object_name"]: row["file_bytes"]
        for row in awkward.make_tables()["raw_files"]
    }
    files |= {
        "tricky.csv": edge_case_csv.encode(),
        "blank end.csv": b"zip\n1\n" + b"\n" * 20,
    }
    zone = RawZone(spark, str(tmp_path))
    zone.ingest(
        create_archives_df(spark, archive(1, make_zip(*files.items()))), part_bytes=3
    )
    assert zone.objects().filter("object_name = 'tricky.csv'").count() > 2
    listing = {
        row.object_name: (row.size_bytes, row.sha256)
        for row in zone.listing().collect()
    }
    assert listing == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    unsplit_df = objects(
        spark, *(make_stored_object(name, content) for name, content in files.items())
    )
    for reader in (parse_objects, check_headers, infer_types):
        assert_same_rows(
            collect_records(reader(zone.objects()).drop("stored_at")),
            collect_records(reader(unsplit_df).drop("stored_at")),
        )
    assert "Exchange" not in get_executed_plan(parse_objects(zone.objects()))


def test_large_member_is_streamed_with_bounded_memory():
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("large.csv", b"street\n" + (b"x" * 999 + b"\n") * 64_000)
    tracemalloc.start()
    try:
        parts = split_into_parts(
            zipfile.ZipFile(zip_buffer).open("large.csv"), "large.csv"
        )
        assert sum(len(part["file_bytes"]) for part in parts) == 64_000_007
        assert tracemalloc.get_traced_memory()[1] < 16_000_000
    finally:
        tracemalloc.stop()


def test_directory_tree_is_stored_under_relative_paths(spark, tmp_path):
    files = {
        "top.csv": "1",
        "train/2024 é/a+b 100%.csv": "2",
        "day=1/x.txt": "3",
        "train/empty.csv": "",
    }
    files |= {"train/_b.csv": "4", "train/.d.csv": "5", "_2024/c.csv": "6"}
    files |= {"2024-01-01T10:00.csv": "7", "[x]*.gz": "89"}
    root = tmp_path / "drop zone"
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    zone = RawZone(spark, str(tmp_path / "raw"))
    zone.start_from(objects(spark, make_stored_object("top.csv", "old")))
    (root / "dangling").symlink_to(root / "nowhere")
    (root / os.fsdecode(b"not utf-8 \xff")).write_text("0")
    report_df = zone.store(read_directory(spark, f"{root}/", part_bytes=1))
    assert any("UTF-8" in row.problem for row in report_df.collect())
    assert read_zone_contents(zone) == files
    assert sorted(row.outcome for row in zone.listing().collect()) == ["added"] * 8 + [
        "replaced"
    ]


def test_reloading_an_object_replaces_only_its_rows(spark, tmp_path):
    landed = LandedTransactions(spark, str(tmp_path))
    initial_batch = [
        make_stored_object(name, "zip\n1\nbad\n")
        for name in ("kept.csv", "revised.csv", "emptied.csv")
    ]
    for batch in (
        initial_batch,
        initial_batch,
        [
            make_stored_object("revised.csv", "zip\n2\n3\n"),
            make_stored_object("emptied.csv", ""),
        ],
    ):
        landed.load(objects(spark, *batch))
    landed_df = landed.rows().select("object_name", "zip")
    assert sorted(landed_df.collect()) == [
        ("kept.csv", 1),
        ("revised.csv", 2),
        ("revised.csv", 3),
    ]
    assert landed.quarantine().collect() == [("kept.csv", 2, "bad")]


def test_merge_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    export_df = create_local_dataframe(
        spark, [make_transaction(1, trans_num="known"), make_transaction(2)], RAW_SCHEMA
    )
    newer = make_stored_object(
        "train/a.csv", "trans_num,amt\nknown,5\nnew,6\n,7\nbad,x\n", hours=2
    )
    older = make_stored_object(
        "train/b.csv", "trans_num,amt\nknown,1\nnew,2\n", hours=1
    )
    merged = collect_records(
        merge_into_history(objects(spark, newer), str(tmp_path), export_df), "trans_num"
    )
    assert [row["outcome"] for row in merged] == ["kept", "updated", "inserted"]
    assert [(row["amt"], row["city"]) for row in merged[1:]] == [(5, None), (6, None)]
    assert {name: merged[0][name] for name in RAW_COLUMNS} == make_transaction(2)
    rejected_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "record_no", "reason"
    )
    assert sorted(rejected_df.collect()) == [(3, "no trans_num"), (4, "malformed")]
    assert (
        collect_records(
            merge_into_history(objects(spark, newer, older), str(tmp_path), export_df),
            "trans_num",
        )
        == merged
    )
