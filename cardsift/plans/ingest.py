"""The raw zone, which stores every source file unmodified, keyed by its relative path.

The zone is a table with one row per small object, or per part of a large one. This compacts millions of
small files into a few large Parquet files and makes each ingest atomic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.dedup import get_latest_per_key
from cardsift.operators.lookup import broadcast_if_small
from cardsift.runtime import run_concurrently, materialize, temporary_scratch
from cardsift.schema import BIGINT, INT, STRING, TIMESTAMP, struct
from cardsift.sources.archives import unpack_archives
from cardsift.sources.parts import (
    LARGE_CELL_PARQUET_OPTIONS,
    PART_BYTES,
    PART_TYPES,
    as_parts,
)
from cardsift.sources.tables import publish
from cardsift.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_ZONE_SCHEMA = struct(
    object_name=STRING,
    stored_at=TIMESTAMP,
    **PART_TYPES,
    archive_id=BIGINT,
    member_no=INT,
    outcome=STRING,
)
_DOWNLOAD_SCHEMA = struct(archive_id=BIGINT, fetched_at=TIMESTAMP)
_LINEAGE_COLUMNS = ("object_name", "stored_at", "archive_id", "member_no")
_IS_LAST_PART = "sha256 IS NOT NULL"


class RawZone:
    """Manages the raw objects, the log of ingested downloads and the read error reports under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.table = VersionedTable(
            spark,
            f"{folder}/objects",
            _ZONE_SCHEMA,
            ["object_name"],
            options=LARGE_CELL_PARQUET_OPTIONS,
        )
        self._taken_in = VersionedTable(
            spark, f"{folder}/archives", _DOWNLOAD_SCHEMA, _DOWNLOAD_SCHEMA.names
        )

    def start_from(self, objects: DataFrame) -> None:
        """Initialize the zone with the given objects if it doesn't already exist."""
        self.table.create(as_parts(objects).selectExpr("*", "'kept' AS outcome"))

    def store(self, files: DataFrame) -> DataFrame:
        """Upsert files from `read_directory` by object name and return a report of the unreadable ones."""
        with temporary_scratch(self.spark):
            parts = materialize(files, LARGE_CELL_PARQUET_OPTIONS)
            report = self._report(parts, ["object_name"], "unreadable_files")
            existing = self.listing().selectExpr("object_name", "'replaced' AS outcome")
            readable = parts.join(
                broadcast_if_small(report), "object_name", "left_anti"
            )
            updates = readable.join(broadcast_if_small(existing), "object_name", "left")
            self.table.upsert(updates.fillna({"outcome": "added"}))
        return report

    def ingest(self, archives: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
        """Upsert the members of all new, readable archives and return a report of the unreadable archives.

        An archive member replaces a standalone file with the same name. Among members, precedence goes to the
        latest download, then the highest archive ID, then the last in its archive, both within and across runs.
        """
        download_keys = _DOWNLOAD_SCHEMA.names
        if self._taken_in.exists():
            archives = archives.join(
                broadcast_if_small(self._taken_in.read()), download_keys, "left_anti"
            )
        with temporary_scratch(self.spark):
            unpacked = materialize(
                unpack_archives(archives, part_bytes), LARGE_CELL_PARQUET_OPTIONS
            )
            unreadable = broadcast_if_small(
                unpacked.filter("problem IS NOT NULL").select(*download_keys)
            )
            readable = unpacked.filter("problem IS NULL").join(
                unreadable, download_keys, "left_anti"
            )
            _, report = run_concurrently(
                self.spark,
                lambda: self.table.upsert(
                    self._newer_than_stored(
                        readable.withColumnRenamed("fetched_at", "stored_at")
                    )
                ),
                lambda: self._report(unpacked, download_keys, "unreadable_archives"),
            )
            self._taken_in.upsert(readable.select(*download_keys).distinct())
        return report

    def objects(self) -> DataFrame:
        """Return the name, timestamp and parts of every object."""
        return self.table.read().selectExpr("object_name", "stored_at", *PART_TYPES)

    def listing(self) -> DataFrame:
        """List each object's size, checksum, source archive and ingest outcome without reading its contents."""
        last_parts = self.table.read().filter(_IS_LAST_PART)
        return last_parts.selectExpr(
            "object_name", "size_bytes", "sha256", "archive_id", "outcome"
        )

    def _report(self, df: DataFrame, key: list[str], name: str) -> DataFrame:
        report = publish(
            df.filter("problem IS NOT NULL").select(*key, "problem"), self.folder, name
        )
        if n_errors := report.count():
            logger.warning(
                "%d deliveries could not be read; see %s/%s",
                n_errors,
                self.folder,
                name,
            )
        return report

    def _newer_than_stored(self, members: DataFrame) -> DataFrame:
        """Return parts of members that take precedence for their name, using lineage to avoid shuffling contents."""
        candidates = members.filter(_IS_LAST_PART).selectExpr(
            *_LINEAGE_COLUMNS, "false AS is_stored"
        )
        candidates = candidates.union(
            self.table.read()
            .filter(_IS_LAST_PART)
            .selectExpr(*_LINEAGE_COLUMNS, "true AS is_stored")
        )
        precedence = [
            "archive_id IS NOT NULL",
            "stored_at",
            "archive_id",
            "member_no",
            "is_stored",
        ]
        outcome_expr = "if(bool_or(is_stored), 'replaced', 'added') AS outcome"
        latest_members = get_latest_per_key(
            candidates, "object_name", precedence, outcome_expr
        ).filter("NOT is_stored")
        member_keys = materialize(
            latest_members.selectExpr(*_LINEAGE_COLUMNS[1:], "outcome")
        )
        return members.join(broadcast_if_small(member_keys), list(_LINEAGE_COLUMNS[1:]))
