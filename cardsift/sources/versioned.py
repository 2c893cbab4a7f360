"""Versioned Parquet tables that a job can read and update in the same run.

Overwriting a directory deletes it before the new rows are written, so an interrupted job would lose
the table. Instead, each write goes to a new subdirectory and becomes visible only once Spark adds its
``_SUCCESS`` marker. Upserts write only the changed rows, and reads drop superseded rows (merge-on-read).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.operators.lookup import broadcast_if_small
from cardsift.runtime import resolve_hadoop_path, create_local_dataframe, path_exists
from cardsift.schema import STRING, pad_to_schema, struct, get_column_types

# Every upsert slows down reads. At this interval, the table is compacted into a snapshot if upserts have
# doubled its size on disk, which keeps the total bytes written proportional to the upserted data.
UPSERTS_BETWEEN_SNAPSHOTS = 50

# Writes are grouped into series directories of this size, so finding the latest doesn't list them all.
_WRITES_PER_SERIES = 1000

_SNAPSHOT, _UPSERT = "snapshot", "upsert"
_PLAINLY_SMALL_BYTES = 8 * 2**20


class _Write(NamedTuple):
    number: int
    kind: str
    tag: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table. Rows that share a ``key`` are replaced together; keys must not be null."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_tag() is not None

    def last_tag(self) -> str | None:
        """Return the tag of the latest committed write, or None if there is none."""
        return next(
            (write.tag for write in filter(self._is_complete, self._newest_first())),
            None,
        )

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed, so a resumed job can skip it."""
        return any(map(self._is_complete, self._newest_first(tag)))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Later writes don't affect the returned DataFrame.

        If a materialized ``keys`` DataFrame is given, rows are filtered to those keys during the scan.
        """
        writes = self._current()
        if not writes:
            return create_local_dataframe(self.spark, [], self.schema)
        key_filter_df = (
            None
            if keys is None
            else broadcast_if_small(keys.selectExpr(*self.key).distinct())
        )
        df = self._scan(writes, key_filter_df)
        if self.key and (upserts := writes[1:]):
            # Only look up keys from subsequent upserts; the first write is usually by far the largest.
            latest_writes_df = (
                self._scan(upserts, key_filter_df)
                .groupBy(*self.key)
                .agg(F.expr("max(write) AS write"))
            )
            if sum(map(self._size, upserts)) > _PLAINLY_SMALL_BYTES:
                # Spark estimates from file sizes, but the keys alone are often small enough to broadcast.
                latest_writes_df = broadcast_if_small(latest_writes_df)
            is_superseded = " AND ".join(
                [
                    *(f"old.{name} = new.{name}" for name in self.key),
                    "old.write < new.write",
                ]
            )
            df = df.alias("old").join(
                latest_writes_df.alias("new"), F.expr(is_superseded), "left_anti"
            )
        return df.selectExpr(*self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it doesn't exist."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame, tag: str = "rows") -> None:
        """Replace the table's contents with ``df``. Missing columns are filled with nulls."""
        self._write(df, _SNAPSHOT, tag)

    def add(self, df: DataFrame, tag: str = "rows") -> None:
        """Write ``df`` incrementally, superseding rows with matching keys. If the table has no key, append the rows."""
        self._write(df, _UPSERT, tag)

    def upsert(self, df: DataFrame, tag: str = "rows") -> None:
        """Write rows as `add` does, with periodic compaction for tables whose keys are updated frequently."""
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by")
        self.add(df, tag)
        if next(self._newest_first()).number % UPSERTS_BETWEEN_SNAPSHOTS == 0:
            base_size, *upsert_sizes = map(self._size, self._current())
            if sum(upsert_sizes) >= base_size:
                self.replace(self.read(), tag)

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded and aborted writes, which can be deleted once no job is reading them."""
        active_writes = self._current()
        latest_number = active_writes[-1].number if active_writes else 0
        return [
            self._folder(write)
            for write in self._newest_first()
            if write.number < latest_number and write not in active_writes
        ]

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        number = next((write.number for write in self._newest_first()), 0) + 1
        writer = pad_to_schema(df, self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.options).partitionBy(*self.partition_by).parquet(
            self._folder(_Write(number, kind, tag))
        )

    def _scan(self, writes: Sequence[_Write], keys: DataFrame | None) -> DataFrame:
        reader = self.spark.read.schema(
            struct(**get_column_types(self.schema), write=STRING)
        ).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, writes))
        return df if keys is None else df.join(keys, list(self.key), "left_semi")

    def _current(self) -> list[_Write]:
        """Return the latest snapshot and subsequent upserts, oldest first, without inspecting earlier writes."""
        writes = []
        for write in filter(self._is_complete, self._newest_first()):
            writes.insert(0, write)
            if write.kind == _SNAPSHOT:
                break
        return writes

    def _newest_first(self, tag: str = "*") -> Iterator[_Write]:
        for series in self._names_from_last("series=*"):
            for name in self._names_from_last(f"{series}/write=*-{tag}"):
                number, kind, write_tag = name.removeprefix("write=").split("-", 2)
                yield _Write(int(number), kind, write_tag)

    def _names_from_last(self, pattern: str) -> Iterator[str]:
        file_system, glob_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{pattern}"
        )
        # Hadoop returns the matches sorted by name, and names start with their zero-padded number.
        return (
            status.getPath().getName()
            for status in reversed(file_system.globStatus(glob_path) or ())
        )

    def _folder(self, write: _Write) -> str:
        series = write.number // _WRITES_PER_SERIES
        return f"{self.path}/series={series:07d}/write={write.number:010d}-{write.kind}-{write.tag}"

    def _is_complete(self, write: _Write) -> bool:
        return path_exists(self.spark, f"{self._folder(write)}/_SUCCESS")

    def _size(self, write: _Write) -> int:
        file_system, folder = resolve_hadoop_path(self.spark, self._folder(write))
        return file_system.getContentSummary(folder).getLength()
