"""Spark session utilities for shared scratch storage, materialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timezone
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting: on a cluster, a temporary folder would exist
    on one machine and vanish with it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsift-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame to a shared scratch table, which survives executor loss, and read it back.

    The table is deleted when the innermost `temporary_scratch` block exits, or on application exit if there is none.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    df.write.options(**options or {}).parquet(folder)
    if (scratch_folders := _scratch_in_scope.get()) is not None:
        scratch_folders.append(folder)
    else:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. They must not be read afterwards."""
    scratch_folders: list[str] = []
    token = _scratch_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in scratch_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side records, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that short Spark stages can share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(
        spark, lambda action: action(), actions, at_once=len(actions)
    )
