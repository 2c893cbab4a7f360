"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsift.runtime import is_local, session_settings, temporary_scratch
from cardsift.sources.versioned import VersionedTable

# State store defaults for this package's streams. Values set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Destination:
    """The directory for a stream's output tables and checkpoint, and its trigger interval.

    Without an interval such as ``"30 seconds"``, the stream processes all available input and then stops.
    """

    folder: str
    interval: str | None = None

    def append(self, df: DataFrame, name: str, *partition_by: str) -> LiveTable:
        """Append to a Parquet table. The file sink's metadata log guarantees exactly-once output."""
        spark = df.sparkSession
        path = f"{self.folder}/{name}"
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return LiveTable(
            self._start(df, writer), lambda: spark.read.schema(df.schema).parquet(path)
        )

    def upsert(self, agg_df: DataFrame, name: str, *key_cols: str) -> LiveTable:
        """Upsert a streaming aggregation by key. Each micro-batch writes only the groups it updated."""
        table = VersionedTable(
            agg_df.sparkSession, f"{self.folder}/{name}", agg_df.schema, key_cols
        )
        return LiveTable(
            self.each_batch_once(agg_df, table, table.upsert, "update"), table.read
        )

    def replace(self, agg_df: DataFrame, name: str) -> LiveTable:
        """Overwrite the table with the complete result of a small aggregation on each micro-batch."""
        table = VersionedTable(
            agg_df.sparkSession, f"{self.folder}/{name}", agg_df.schema
        )
        return LiveTable(
            self.each_batch_once(agg_df, table, table.replace, "complete"), table.read
        )

    def each_batch_once(
        self,
        df: DataFrame,
        table: VersionedTable,
        write_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch idempotently by calling ``write_fn`` with the batch and a tag.

        ``write_fn`` must write to ``table`` last and pass the tag to that write. Spark may replay the last
        batch after a restart, and the tag identifies whether it was already committed.
        """

        def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            tag = f"{query_id.replace('-', '')}_{batch_id}"
            if table.last_tag() == tag:
                # A replayed batch must still be executed so that the state store is updated.
                batch_df.write.format("noop").mode("append").save()
            else:
                with temporary_scratch(batch_df.sparkSession):
                    write_fn(batch_df, tag)

        return self._start(
            df, df.writeStream.outputMode(mode).foreachBatch(write_if_uncommitted)
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with session_settings(df.sparkSession, _get_state_defaults(df.sparkSession)):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def _get_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults for config keys that are not set on the session."""
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Every shuffle partition gets a state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # On a local filesystem, the default manager spawns several shell processes for each file it commits.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
