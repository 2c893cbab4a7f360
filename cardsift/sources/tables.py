"""Read Parquet inputs with their declared schemas, and write plain Parquet outputs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift import schema

# Schemas of the tables in a data directory. Each table is a Parquet file or directory named ``<name>.parquet``.
TABLE_SCHEMAS = {
    "card_txns": schema.RAW_SCHEMA,
    "holdout_txns": schema.RAW_SCHEMA,
    "raw_files": schema.OBJECT_SCHEMA,
    "dataset_archives": schema.ARCHIVE_SCHEMA,
    "feature_rows": schema.FEATURE_ROW_SCHEMA,
    "score_requests": schema.REQUEST_SCHEMA,
    "serving_payloads": schema.PAYLOAD_SCHEMA,
    "model_versions": schema.VERSION_SCHEMA,
    "training_runs": schema.RUN_SCHEMA,
}

# Process a backlog in micro-batches of this many files to limit the work lost if the query stops.
FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without opening any files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate their input."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    input_schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a single Parquet file, or a directory of incoming Parquet files, as a stream."""
    # The file source accepts a directory or a glob, but not a single file. This glob matches either kind of path.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return (
        spark.readStream.schema(input_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return read_parquet_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def publish(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's output to ``output_dir/name``, overwriting any previous output, and read it back."""
    path = f"{output_dir}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        stored_df.selectExpr(*(f"`{column}`" for column in df.columns))
        if partition_by
        else stored_df
    )
