"""Extract the members of ZIP archives, from a downloads table or a directory, as object parts."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cardsift import schema
from cardsift.sources.directories import list_files, open_entry
from cardsift.sources.parts import (
    PART_BYTES,
    PART_TYPES,
    split_into_parts,
    flat_map_rows,
)

MEMBER_SCHEMA = schema.struct(
    archive_id=schema.BIGINT,
    fetched_at=schema.TIMESTAMP,
    member_no=schema.INT,
    object_name=schema.STRING,
    **PART_TYPES,
    problem=schema.STRING,
)

# Exceptions the standard library raises for truncated, corrupt or encrypted archives, or unsupported compression.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(archives: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return the parts of every file in each archive. Members are streamed, so they can be of any size.

    If an archive can't be fully read, its last row has ``problem`` set and the caller must drop its parts.
    """

    def unpack_archive(archive: dict) -> Iterator[dict]:
        metadata = {name: archive[name] for name in ("archive_id", "fetched_at")}
        try:
            yield from (
                {**metadata, **part} for part in _iter_member_parts(archive, part_bytes)
            )
        except _ARCHIVE_READ_ERRORS as error:
            yield {**metadata, "problem": f"{type(error).__name__}: {error}"}

    return flat_map_rows(archives, unpack_archive, MEMBER_SCHEMA)


def read_archive_directory(spark: SparkSession, root: str) -> DataFrame:
    """List the ``.zip`` files under a directory as archives to read in place. ``archive_id`` is a hash of the path."""
    files_df = list_files(spark, root).filter(
        "endswith(lower(name), '.zip') OR problem IS NOT NULL"
    )
    return files_df.selectExpr(
        "xxhash64(name) AS archive_id", "modified_at AS fetched_at", "uri", "name"
    )


def _iter_member_parts(archive: dict, part_bytes: int) -> Iterator[dict]:
    if "uri" not in archive and archive["zip_bytes"] is None:
        raise ValueError("nothing was downloaded")
    with (
        open_entry(archive) if "uri" in archive else io.BytesIO(archive["zip_bytes"])
    ) as stream:
        zip_file = zipfile.ZipFile(stream)
        for member_no, entry in enumerate(
            entry for entry in zip_file.infolist() if not entry.is_dir()
        ):
            name = _sanitize_member_path(entry.filename)
            # Read unnamed members too, since a checksum failure invalidates the whole archive.
            for part in split_into_parts(zip_file.open(entry), name, part_bytes):
                if name:
                    yield {"member_no": member_no, "object_name": name, **part}


def _sanitize_member_path(path: str) -> str:
    """Remove empty, ``.`` and ``..`` segments to prevent path traversal outside the raw zone."""
    return "/".join(
        segment for segment in path.split("/") if segment not in ("", ".", "..")
    )
