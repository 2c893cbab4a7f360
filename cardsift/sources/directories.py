"""List and read directory trees on the executors.

Spark's built-in file sources skip names that start with a dot or an underscore, and hold the full file
listing on the driver. Here each level of the tree is a DataFrame, and paths are opened through PyArrow's
file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import timezone
from functools import reduce
from os.path import abspath
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cardsift.runtime import create_local_dataframe, materialize
from cardsift.schema import BIGINT, BOOLEAN, STRING, TIMESTAMP, struct
from cardsift.sources.parts import (
    PART_BYTES,
    PART_TYPES,
    split_into_parts,
    flat_map_rows,
)

# ``uri`` is the root URI, and ``name`` is the path relative to it.
ENTRY_SCHEMA = struct(
    uri=STRING,
    name=STRING,
    is_folder=BOOLEAN,
    size=BIGINT,
    modified_at=TIMESTAMP,
    problem=STRING,
)
FILE_PART_SCHEMA = struct(
    object_name=STRING, stored_at=TIMESTAMP, **PART_TYPES, problem=STRING
)


def _resolve_path(uri: str, name: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        file_system, root = fs.LocalFileSystem(), uri
    else:
        file_system, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return file_system, f"{root.rstrip('/')}/{name}" if name else root


def open_entry(entry: dict) -> BinaryIO:
    """Open a listed file as a seekable stream."""
    file_system, path = _resolve_path(entry["uri"], entry["name"])
    return file_system.open_input_file(path)


def _list_children(folder: dict) -> Iterator[dict]:
    file_system, path = _resolve_path(folder["uri"], folder["name"])
    prefix = folder["name"] and f"{folder['name']}/"
    try:
        file_infos = file_system.get_file_info(fs.FileSelector(path))
    except OSError as error:
        yield {**folder, "is_folder": False, "problem": str(error)}
        return
    for info in file_infos:
        entry = {"uri": folder["uri"], "name": prefix, "is_folder": False}
        try:
            entry["name"] += info.base_name
        except UnicodeDecodeError as error:
            yield {**entry, "problem": f"the name {error.object!r} isn't UTF-8"}
            continue
        if info.type == fs.FileType.File:
            yield {
                **entry,
                "size": info.size,
                "modified_at": info.mtime.astimezone(timezone.utc).replace(tzinfo=None),
            }
        elif info.type == fs.FileType.Directory:
            yield {**entry, "is_folder": True}
        else:
            yield {**entry, "problem": "neither a file nor a folder"}


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition entries by name. Rows are small but costly to process, so the partition count must be explicit."""
    return entries.repartition(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list all files under a directory, including hidden ones. Unusable entries have ``problem`` set."""
    uri = root if re.match("[A-Za-z][A-Za-z0-9+.-]+:/", root) else abspath(root)
    file_system, path = _resolve_path(uri, "")
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"There is no folder at {root}")
    folders_df = create_local_dataframe(spark, [{"uri": uri, "name": ""}], ENTRY_SCHEMA)
    level_dfs = []
    while True:
        level_dfs.append(
            materialize(flat_map_rows(folders_df, _list_children, ENTRY_SCHEMA))
        )
        if level_dfs[-1].filter("is_folder").isEmpty():
            return _repartition_entries(
                reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
            )
        folders_df = _repartition_entries(level_dfs[-1].filter("is_folder"))


def read_directory(
    spark: SparkSession, root: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read every file under a directory as object parts, using its relative path as the object name.

    If a file can't be read, its last row has ``problem`` set. Other files are unaffected.
    """

    def read_file_parts(entry: dict) -> Iterator[dict]:
        metadata = {"object_name": entry["name"], "stored_at": entry["modified_at"]}
        if entry["problem"]:
            yield {**metadata, "problem": entry["problem"]}
            return
        try:
            with open_entry(entry) as stream:
                yield from (
                    {**metadata, **part}
                    for part in split_into_parts(stream, entry["name"], part_bytes)
                )
        except (OSError, pa.ArrowInvalid) as error:
            yield {**metadata, "problem": str(error)}

    return flat_map_rows(list_files(spark, root), read_file_parts, FILE_PART_SCHEMA)
