"""Run vectorised kernels over a DataFrame in size-bounded Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.llm.words import lengths_to_offsets

SLICE_BYTES = 2**20
_ROW_BYTES = 64
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]


def clean_text(col_name: str) -> Column:
    """Clean a text column for kernels, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def select_id_and_text(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the ID column, cast to long, and the cleaned ``text`` column."""
    return docs.select(F.col(id_col).cast("long"), clean_text("text"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into (start, stop) ranges whose total size exceeds ``limit`` by at most their last element."""
    range_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def _estimate_cell_bytes(column: pa.Array) -> np.ndarray | int:
    """Estimate the byte size of each value in a string, binary or list column. Return 0 for other types."""
    if column.type in _TEXT_TYPES:
        return pc.binary_length(column).fill_null(0).to_numpy()
    if not pa.types.is_list(column.type):
        return 0
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    if column.type.value_type in _TEXT_TYPES:
        return np.diff(
            lengths_to_offsets(_estimate_cell_bytes(column.flatten()))[
                lengths_to_offsets(lengths)
            ]
        )
    return 4 * lengths


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices of about ``limit`` bytes."""
    # Spark reuses Python workers across stages. Sharing one allocator lets Arrow and NumPy reuse each other's
    # freed memory, and lets all unused memory be released after each batch.
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    for batch in batches:
        row_sizes = sum(
            map(_estimate_cell_bytes, batch.columns),
            np.full(batch.num_rows, _ROW_BYTES),
        )
        for start, stop in split_ranges_by_size(row_sizes, limit):
            yield batch.slice(start, stop - start)
        pool.release_unused()


def map_slices(
    df: DataFrame, kernel: Kernel, output_ddl: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to each batch slice of a DataFrame. The kernel returns its output columns keyed by name."""
    arrow_schema = ddl_to_arrow_schema(output_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit):
            yield pa.RecordBatch.from_pydict(kernel(batch), arrow_schema)

    return df.mapInArrow(map_batches, output_ddl)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the unmodified rows whose cleaned ``text`` satisfies the predicate, in one scan with no shuffle."""
    # Only invalid UTF-8 text needs a second, repaired copy. Positional column names avoid name collisions.
    repaired_col = F.when(
        ~F.is_valid_utf8(F.col("text").cast("string")), clean_text("text")
    )
    n_columns = len(docs.columns)
    text_idx = [name.lower() for name in docs.columns].index("text")
    df = docs.select("*", repaired_col).toDF(
        *(f"column_{i}" for i in range(n_columns + 1))
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            repaired = batch.column(n_columns)
            texts = pc.coalesce(
                repaired, batch.column(text_idx).cast(repaired.type, safe=False)
            ).fill_null("")
            yield batch.select(range(n_columns)).filter(pa.array(predicate(texts)))

    return df.mapInArrow(filter_batches, df.schema[:n_columns]).toDF(*docs.columns)
