"""Streaming ingestion jobs that keep training inputs up to date: typed rows, cleaned rows and scaler statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsift.operators.dedup import get_latest_per_key
from cardsift.operators.lookup import broadcast_if_small
from cardsift.operators.scaling import compute_scaler_statistics
from cardsift.plans.load import LandedTransactions
from cardsift.runtime import materialize
from cardsift.schema import NUMERICS
from cardsift.streaming.repeats import deduplicate_stream
from cardsift.streaming.sinks import Destination, LiveTable


def load_objects(objects: DataFrame, destination: Destination) -> LiveTable:
    """Load incoming objects into the typed table and quarantine malformed records. The result holds daily totals."""
    landed = LandedTransactions(
        objects.sparkSession, f"{destination.folder}/transactions"
    )

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        # A redelivered object replaces its earlier rows, even if both deliveries are in the same batch.
        # Find duplicate names without shuffling file contents, then deduplicate only those objects.
        duplicates_df = materialize(
            batch_df.groupBy("object_name").count().filter("count > 1")
        )
        if not duplicates_df.isEmpty():
            names_df = broadcast_if_small(duplicates_df)
            latest_df = get_latest_per_key(
                batch_df.join(names_df, "object_name", "left_semi"),
                "object_name",
                ["stored_at"],
            )
            batch_df = batch_df.join(names_df, "object_name", "left_anti").unionByName(
                latest_df
            )
        landed.load(batch_df, tag)

    return LiveTable(
        destination.each_batch_once(objects, landed.table, load_batch),
        landed.totals_by_day,
    )


def deduplicate_transactions(
    transactions: DataFrame, destination: Destination
) -> LiveTable:
    """Append each distinct row to the cleaned table. In a feed, rows with the same ``row_idx`` are exact duplicates."""
    return destination.append(deduplicate_stream(transactions, "row_idx"), "cleaned")


def maintain_scaler(transactions: DataFrame, destination: Destination) -> LiveTable:
    """Maintain scaler statistics over all distinct rows by merging each batch's moments into the running moments."""
    deduplicated_df = deduplicate_stream(
        transactions.selectExpr("row_idx", *NUMERICS), "row_idx"
    )
    return destination.replace(compute_scaler_statistics(deduplicated_df), "scaler")
