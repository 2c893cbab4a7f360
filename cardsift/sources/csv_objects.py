"""Parse raw zone CSV objects into typed transactions.

Each object has its own header, so Spark's CSV reader, which applies one column order to all
files, can't read the zone. Objects are parsed with SQL functions instead, in a single scan and
entirely within the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions import csv_text
from cardsift.functions.values import evaluate_once, text, texts
from cardsift.schema import LABEL, NUMERICS, RAW_COLUMNS, RAW_TYPES, STRING
from cardsift.sources.parts import as_parts

IS_CSV = r"object_name RLIKE r'(?i)\.csv\z'"
FOLDER = "if(contains(object_name, '/'), substring_index(object_name, '/', 1), NULL)"

# Values of ``status``: the per-object marker row, a valid record and a malformed record.
OBJECT = "object"
LOADED = "loaded"
MALFORMED = "malformed"

RECORDS_PER_BLOCK = 1_000


def filter_by_folder(objects: DataFrame, folder: str) -> DataFrame:
    """Return the objects under a top-level folder. The filter is pushed down to the scan."""
    return objects.where(f"startswith(object_name, {text(folder + '/')})")


def parse_objects(objects: DataFrame) -> DataFrame:
    """Return one row per record, with the 23 raw columns and a ``status`` of ``loaded`` or ``malformed``.

    Every object, including empty and non-CSV ones, also gets a marker row with status ``object`` and
    ``record_no`` 0, so per-file reports don't need a second scan. Malformed records keep their raw text
    in ``record``.
    """
    positions_sql = ", ".join(
        f"int(array_position(header, {text(name)})) - 1" for name in RAW_COLUMNS
    )
    records_df = _parse_blocks(
        _split_into_blocks(objects).selectExpr("*", f"array({positions_sql}) AS places")
    )
    typed_df = with_raw_columns(records_df, "size(fields) > size(header)")
    return typed_df.selectExpr(
        "object_name",
        "stored_at",
        "header",
        "record_no",
        f"CASE WHEN record_no = 0 THEN '{OBJECT}' WHEN is_malformed THEN '{MALFORMED}' ELSE '{LOADED}' END AS status",
        "if(record_no > 0 AND is_malformed, record, NULL) AS record",
        *RAW_COLUMNS,
    )


def with_raw_columns(records: DataFrame, is_too_long: str) -> DataFrame:
    """Add ``is_malformed`` and the 23 typed raw columns, read from ``fields`` at the indices in ``places``."""
    cell_exprs = {name: f"cells[{index}]" for index, name in enumerate(RAW_COLUMNS)}
    sql_types = {
        name: data_type.simpleString() for name, data_type in RAW_TYPES.items()
    }
    numeric_columns = [name for name in RAW_COLUMNS if RAW_TYPES[name] != STRING]
    is_numeric = csv_text.all_strictly_numeric(
        {cell_exprs[name]: sql_types[name] for name in numeric_columns}
    )
    is_out_of_range = " OR ".join(
        f"({cell_exprs[name]} IS NOT NULL AND {name} IS NULL)"
        for name in numeric_columns
    )
    ordered_cells_expr = (
        f"transform(places, place -> {csv_text.null_if_missing('get(fields, place)')})"
    )
    return (
        records.selectExpr("*", f"{evaluate_once(ordered_cells_expr)} AS cells")
        .selectExpr(
            "*",
            *(
                f"try_cast({cell_exprs[name]} AS {sql_types[name]}) AS {name}"
                for name in RAW_COLUMNS
            ),
        )
        .selectExpr(
            "*",
            f"({is_too_long}) OR NOT {is_numeric} OR {is_out_of_range} AS is_malformed",
        )
    )


def check_headers(objects: DataFrame) -> DataFrame:
    """Report each CSV object's missing and extra columns, and whether it supports evaluation and box plots."""
    first_record = csv_text.first_record(csv_text.decode_text("file_bytes"))
    lines_df = (
        as_parts(objects)
        .where(f"{IS_CSV} AND part_no = 0")
        .selectExpr("object_name", f"{first_record} AS line")
    )
    raw_columns = f"array({texts(RAW_COLUMNS)})"
    return lines_df.selectExpr(
        "object_name", f"{csv_text.parse_header('line')} AS header"
    ).selectExpr(
        "object_name",
        f"sort_array(array_except({raw_columns}, header)) AS missing_columns",
        f"sort_array(array_except(header, {raw_columns})) AS extra_columns",
        f"{header_has_columns(LABEL, *NUMERICS)} AS can_evaluate",
        f"{header_has_columns('category', 'amt')} AS has_box_columns",
    )


def header_has_columns(*names: str) -> str:
    """Build a SQL predicate that checks whether ``header`` contains all the given column names."""
    return (
        "("
        + " AND ".join(f"array_contains(header, {text(name)})" for name in names)
        + ")"
    )


def infer_types(objects: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per CSV object and column.

    As in pandas without nullable integers, a single null promotes an integer column to double.
    """
    records_df = _parse_blocks(_split_into_blocks(objects.where(IS_CSV)))
    # Include the header row with null values so that a file without records still lists its columns.
    zip_expr = "if(record_no > 0 AND size(fields) > size(header), NULL, arrays_zip(header, coalesce(fields, array())))"
    fields_df = records_df.selectExpr(
        "object_name", "record_no", f"inline({zip_expr}) AS (column_name, field)"
    )
    cells_df = fields_df.selectExpr("*", f"{csv_text.null_if_missing('field')} AS cell")
    counts_df = cells_df.groupBy("object_name", "column_name").agg(
        F.expr("count_if(record_no > 0) AS n_records"),
        F.expr("count(cell) AS n_values"),
        F.expr(f"count_if({csv_text.is_bigint('cell')}) AS n_integers"),
        F.expr(f"count_if({csv_text.is_number('cell')}) AS n_numbers"),
    )
    return counts_df.selectExpr(
        "object_name",
        "column_name",
        """CASE WHEN n_records = 0 THEN 'string'
                WHEN n_integers = n_records THEN 'bigint'
                WHEN n_numbers = n_values THEN 'double'
                ELSE 'string' END AS inferred_type""",
        "n_values",
        "n_records - n_values AS n_null",
    )


def _split_into_blocks(objects: DataFrame) -> DataFrame:
    """Split objects into blocks of records, each with its ``header`` and the number of its first record.

    Raw zone parts are already small and need no shuffle. Whole objects can be very large, so their blocks
    are repartitioned; only finding the record boundaries requires a sequential scan of such a file.
    """
    content = (
        f"if(part_no = 0, {csv_text.decode_text('file_bytes')}, string(file_bytes))"
    )
    header_line = f"if(part_no = 0, {csv_text.first_record('get(blocks, 0)')}, string(header_bytes))"
    blocks_df = (
        as_parts(objects)
        .where(f"{IS_CSV} OR part_no = 0")
        .selectExpr(
            "*",
            f"if({IS_CSV}, {csv_text.split_record_blocks(content, RECORDS_PER_BLOCK)}, NULL) AS blocks",
        )
        .selectExpr("*", f"{header_line} AS line")
        .selectExpr("*", f"{csv_text.parse_header('line')} AS header")
        .selectExpr(
            "object_name",
            "stored_at",
            "header",
            "first_record_no",
            "posexplode_outer(blocks) AS (n, block)",
        )
        .withColumn(
            "first_record_no",
            F.expr(f"first_record_no + coalesce(n, 0) * {RECORDS_PER_BLOCK}L"),
        )
        .drop("n")
    )
    return (
        blocks_df
        if "part_no" in objects.columns
        else blocks_df.repartition("object_name", "first_record_no")
    )


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per record with its ``fields``. Record 0 is the header, even if missing, and has no fields."""
    passthrough_columns = [
        name for name in blocks.columns if name not in ("first_record_no", "block")
    ]
    lines_df = blocks.selectExpr(
        "*", f"posexplode_outer({csv_text.split_records('block')}) AS (place, record)"
    )
    lines_df = lines_df.where("record IS NOT NULL OR first_record_no = 0")
    records_df = lines_df.selectExpr(
        *passthrough_columns,
        "first_record_no + coalesce(place, 0) AS record_no",
        "record",
    )
    return records_df.selectExpr(
        "*", f"if(record_no > 0, {csv_text.parse_fields('record')}, NULL) AS fields"
    )
