"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late duplicates arrive. Only the key is stored in state.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine, so a producer stuck in
    a retry loop would skew the shuffle toward one task. Each map task therefore deduplicates its batches first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield (
                batch if len(first_indices) == len(batch) else batch.take(first_indices)
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def keep_latest_per_partition(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key in each Arrow batch, to reduce shuffle skew from hot keys."""

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values(order_by).drop_duplicates(key, keep="last")
            for pdf in batches
        )

    return df.mapInPandas(deduplicate_batches, df.schema)
