"""Queries that ingest source files into tables and export tables as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.plans.ingest import RawZone
from cardsift.plans.load import LandedTransactions, merge_into_history
from cardsift.runtime import new_scratch_folder
from cardsift.sources import csv_files, csv_objects
from cardsift.sources.tables import read_table


def ingest_archives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract the downloaded archives on top of the existing raw files, and return the raw zone listing."""
    raw_zone = RawZone(spark, out or new_scratch_folder(spark, "raw-zone"))
    raw_zone.start_from(read_table(spark, data_dir, "raw_files"))
    raw_zone.ingest(read_table(spark, data_dir, "dataset_archives"))
    return raw_zone.listing()


def read_raw_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the raw zone's CSV files into typed transactions, quarantining malformed records."""
    return _load_landed_transactions(spark, data_dir, out).rows()


def load_raw_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the raw zone into the typed table, and return the load totals per object."""
    return _load_landed_transactions(spark, data_dir, out).totals_by_object()


def raw_file_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's missing and extra columns, based only on its header."""
    return csv_objects.check_headers(read_table(spark, data_dir, "raw_files"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file without using a declared schema."""
    return csv_objects.infer_types(read_table(spark, data_dir, "raw_files"))


def merge_landed_txns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert transactions from the landed training files into the training history, and return the result."""
    landed_df = csv_objects.filter_by_folder(
        read_table(spark, data_dir, "raw_files"), "train"
    )
    history_df = merge_into_history(
        landed_df,
        out or new_scratch_folder(spark, "history"),
        read_table(spark, data_dir, "card_txns"),
    )
    return history_df.selectExpr(
        "trans_num",
        "cc_num",
        "category",
        "amt",
        "unix_time",
        "is_fraud",
        "object_name",
        "outcome",
    )


def export_processed_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each split's features and labels as CSV, and read the files back."""
    output_dir = out or new_scratch_folder(spark, "csv-export")
    csv_files.export_splits(read_table(spark, data_dir, "feature_rows"), output_dir)
    return csv_files.read_exported_splits(spark, output_dir)


def export_raw_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the training export as CSV, and read every row back with the reader for large exports."""
    output_dir = out or new_scratch_folder(spark, "csv-export")
    path = csv_files.write_transactions_csv(
        read_table(spark, data_dir, "card_txns"), output_dir
    )
    return csv_files.read_transactions_csv(spark, path).drop("malformed_record")


def _load_landed_transactions(
    spark: SparkSession, data_dir: str, out: str | None
) -> LandedTransactions:
    landed = LandedTransactions(spark, out or new_scratch_folder(spark, "landed"))
    landed.load(read_table(spark, data_dir, "raw_files"))
    return landed
