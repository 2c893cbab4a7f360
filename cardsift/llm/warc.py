"""Parse web archive (WARC) files into a DataFrame of records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.batches import ddl_to_arrow_schema, slice_batches
from cardsift.sources.directories import list_files, open_entry

# Maps output column names to WARC header fields.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}

_WARC_RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in WARC_FIELDS)}, "
    "http_status int, headers array<struct<name string, value string>>, payload binary, error string"
)
_FLUSH_BYTES = 8 * 2**20
_READ_BYTES = 2**16
_RECORD_OVERHEAD = 4096
_MAX_BLOCK_BYTES = 2**31 - 1 - _FLUSH_BYTES

_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\r\n]*")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


def _parse_header_fields(raw_headers: bytes) -> list[tuple[str, str]]:
    pairs = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("A record doesn't start with its WARC version")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = {
            name.lower(): value for name, value in _parse_header_fields(b"".join(lines))
        }
        length = int(fields.get("content-length", -1))
        if (
            not 0 <= length <= _MAX_BLOCK_BYTES
            or len(block := stream.read(length)) < length
        ):
            raise ValueError("A record doesn't have the length that it states")
        record = {column: fields.get(name) for column, name in WARC_FIELDS.items()}
        if record["warc_type"] in ("response", "revisit") and (
            status := _STATUS_LINE_PATTERN.match(block)
        ):
            head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
            record |= {
                "http_status": int(status[1]),
                "headers": _parse_header_fields(head[status.end() :]),
            }
            block = b"".join(body)
        yield record | {"payload": block}


def _parse_files(files: DataFrame, open_file: Callable[[dict], BinaryIO]) -> DataFrame:
    schema = ddl_to_arrow_schema(_WARC_RECORD_SCHEMA)

    def iter_records_or_error(file: dict) -> Iterator[dict]:
        try:
            with io.BufferedReader(open_file(file), _READ_BYTES) as stream:
                yield from _iter_records(
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek(2)[:2] == b"\x1f\x8b"
                    else stream
                )
        except (ValueError, OSError, EOFError, zlib.error) as error:
            yield {"error": str(error), "payload": None}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for file in (
            file for batch in slice_batches(batches) for file in batch.to_pylist()
        ):
            for record in iter_records_or_error(file):
                buffer.append(record)
                n_bytes += _RECORD_OVERHEAD + len(record["payload"] or b"")
                if n_bytes >= _FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.mapInArrow(parse_partition, _WARC_RECORD_SCHEMA).withColumns(
        {
            "warc_date": F.col("warc_date").try_cast("timestamp"),
            "target_uri": F.btrim("target_uri", F.lit("<>")),
        }
    )


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse each binary ``content`` value (a full or partial WARC file, plain or gzipped) into one row per record.

    Responses and revisits have ``http_status``, ``headers`` and the raw ``payload``; for other records, the
    payload is the entire block. Unparseable dates become null. Corrupt content yields the records before
    the corruption, plus one row with only ``error`` set. Null or empty content produces no rows.
    """
    return _parse_files(
        files.select("content"), lambda file: io.BytesIO(file["content"])
    )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the ``.warc`` and ``.warc.gz`` files under a directory and parse them as in `parse_warc`."""
    return _parse_files(
        list_files(spark, directory).filter(
            r"name RLIKE r'\.warc(\.gz)?$' OR problem IS NOT NULL"
        ),
        open_entry,
    )
