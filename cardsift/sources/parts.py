"""Split objects of any size into parts that fit in rows of bounded size.

An object is the concatenation of its parts' ``file_bytes`` in ``part_no`` order. Only the last part has the whole
object's ``size_bytes`` and ``sha256``. CSV objects are split at record boundaries, and each later part carries
the ``header_bytes`` and the number of its first record, so every part can be parsed independently.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.schema import BIGINT, BINARY, INT, STRING

PART_BYTES = 2**20
PART_TYPES = {
    "file_bytes": BINARY,
    "part_no": INT,
    "first_record_no": BIGINT,
    "header_bytes": BINARY,
    "size_bytes": BIGINT,
    "sha256": STRING,
}

# Spark reads a whole row group at a time if it has few rows, so tables of parts keep their row groups small.
LARGE_CELL_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
}

# A task flushes its buffered rows to Spark when they reach this size.
_FLUSH_BYTES = 16 * 2**20
_ROW_BYTES = 1024

# If no record boundary is found within this many bytes, assume broken quoting and force a split.
_MAX_RECORD_BYTES = 128 * 2**20

# Matches one record in the functions.csv_text dialect, including its line terminator. Unlike in that module, quoted
# fields must be closed, since the buffer may end before the file does.
_COMPLETE_RECORD_PATTERN = re.compile(
    rb'(?:\r?\n)*+((?:[^"\r\n]++|(?<![^,\n"])"[^"]*+"|(?<=[^,\n"])"|\r(?!\n))++)\r?\n'
)


def _scan_complete_records(data: bytes) -> tuple[bytes | None, int, int]:
    """Scan the complete records at the start of ``data`` and return (first record, record count, end offset)."""
    first_record, n_records, end = None, 0, 0
    while match := _COMPLETE_RECORD_PATTERN.match(data, end):
        first_record = first_record or match[1]
        n_records = n_records + 1
        end = match.end()
    return first_record, n_records, end


def split_into_parts(
    stream: BinaryIO, object_name: str, part_bytes: int = PART_BYTES
) -> Iterator[dict]:
    """Read a stream to EOF and yield rows matching ``PART_TYPES``. An empty stream yields one empty part."""
    digest, size, part_counter = hashlib.sha256(), 0, count()
    header, record_no, buffer = None, 0, stream.read(part_bytes)

    def build_part(content: bytes) -> dict:
        nonlocal size
        digest.update(content)
        size += len(content)
        return {
            "file_bytes": content,
            "part_no": next(part_counter),
            "first_record_no": record_no,
            "header_bytes": header,
        }

    # Doubling the buffer keeps the scan linear when a record is longer than a part.
    while chunk := stream.read(
        part_bytes if len(buffer) < 2 * part_bytes else len(buffer)
    ):
        first_record, n_records, end = None, 0, len(buffer)
        if object_name.lower().endswith(".csv"):
            data = buffer if size else buffer.removeprefix(codecs.BOM_UTF8)
            first_record, n_records, records_end = _scan_complete_records(data)
            if n_records or len(buffer) < _MAX_RECORD_BYTES:
                end = records_end and records_end + len(buffer) - len(data)
        if end:
            yield build_part(buffer[:end])
        header, record_no, buffer = (
            header or first_record,
            record_no + n_records,
            buffer[end:] + chunk,
        )
    last_part = build_part(buffer)
    yield {**last_part, "size_bytes": size, "sha256": digest.hexdigest()}


def as_parts(objects: DataFrame) -> DataFrame:
    """Convert whole-object rows to single-part objects. Input that is already split is returned unchanged."""
    if "part_no" in objects.columns:
        return objects
    fingerprint_exprs = (
        "bigint(octet_length(file_bytes)) AS size_bytes",
        "sha2(file_bytes, 256) AS sha256",
    )
    single_part_exprs = (
        "0 AS part_no",
        "0L AS first_record_no",
        "binary(NULL) AS header_bytes",
    )
    return objects.selectExpr("*", *single_part_exprs, *fingerprint_exprs)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], output_schema: StructType
) -> DataFrame:
    """Flat-map ``func`` over the rows, flushing output in batches to limit the ``file_bytes`` held in memory."""
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            for index in range(batch.num_rows):
                for row in func(*batch.slice(index, 1).to_pylist()):
                    buffered_rows.append(row)
                    buffered_bytes += _ROW_BYTES + len(row.get("file_bytes", b""))
                    if buffered_bytes >= _FLUSH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                        buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)
