"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.schema import FEATURES
from cardsift.sources.tables import TABLE_SCHEMAS


def create_local_session(checkpoint_dir):
    """Create a local SparkSession with a large UTC offset to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def write_rows(path, rows, schema):
    """Write dicts to a single Parquet file, filling missing columns with nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def to_feature_matrix(rows):
    """Convert dicts to a NumPy feature matrix."""
    return np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)


def write_tables(data_dir, **tables):
    """Write each list of dicts as a Parquet table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(Path(data_dir) / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.register(name, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()


def collect_records(df, *order_by):
    """Collect a DataFrame as a list of dicts, optionally sorted by ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row}\n!= {expected_row}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that the DataFrame's columns, types and rows match the result of the SQL statement."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table):
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]
