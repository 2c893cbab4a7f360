"""DuckDB reference SQL for the ingestion queries."""

from cardsift.queries.inputs_sql import finite, to_list_literal
from cardsift.schema import NUMERICS, RAW_COLUMNS, RAW_TYPES, STRING

_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')"
_IS_CSV = "lower(object_name) LIKE '%.csv'"
_RAW_COLUMN_LIST = ", ".join(f'"{name}"' for name in RAW_COLUMNS)


def _build_cast_expression(name: str) -> str:
    cell = f"cells[list_position(names, '{name}')]"
    data_type = RAW_TYPES[name].simpleString()
    if data_type == "string":
        return cell
    pattern = _NUMBER_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return f"CASE WHEN regexp_full_match({cell}, {pattern}) THEN TRY_CAST({cell} AS {data_type}) END"


_TYPED_COLUMNS = ", ".join(
    f'{_build_cast_expression(name)} AS "{name}"' for name in RAW_COLUMNS
)
_HAS_TYPE_MISMATCH = " OR ".join(
    f"(cells[list_position(names, '{name}')] IS NOT NULL AND {_build_cast_expression(name)} IS NULL)"
    for name, data_type in RAW_TYPES.items()
    if data_type != STRING
)

# Defines the CTEs ``headers`` (one row per CSV object), ``texts`` and ``records`` (both one row per record).
WITH_CSV_RECORDS = rf"""
    WITH files AS (
        SELECT object_name, stored_at, list_filter(
            list_transform(
                regexp_extract_all(regexp_replace(decode(file_bytes), '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+'),
                lambda line: regexp_replace(line, '\r$', '')),
            lambda line: line != '') AS lines
        FROM raw_files WHERE {_IS_CSV}
    ), split AS MATERIALIZED (
        SELECT object_name, stored_at, record_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
        FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no FROM files)
    ), headers AS (
        SELECT object_name,
               coalesce(list_transform(fields, lambda name: if(name = '', 'row_idx', name)), []) AS names
        FROM files LEFT JOIN (FROM split WHERE record_no = 0) USING (object_name)
    ), texts AS (
        SELECT object_name, stored_at, record_no, names, list_transform(fields, lambda field:
            CASE WHEN field NOT IN {_NULL_TOKENS} THEN field END) AS cells
        FROM split JOIN headers USING (object_name) WHERE record_no > 0
    ), records AS MATERIALIZED (
        SELECT object_name, stored_at, record_no, len(cells) > len(names) OR {_HAS_TYPE_MISMATCH} AS is_malformed, {_TYPED_COLUMNS}
        FROM texts
    )"""

TYPED_CSV_ROWS = f"{WITH_CSV_RECORDS} SELECT object_name, {_RAW_COLUMN_LIST} FROM records WHERE NOT is_malformed"

LOAD_TOTALS_BY_OBJECT = f"""{WITH_CSV_RECORDS}
    SELECT object_name, CASE WHEN contains(object_name, '/') THEN split_part(object_name, '/', 1) END AS folder,
           {_IS_CSV} AS is_csv,
           count(*) FILTER (NOT is_malformed) AS n_loaded, count(*) FILTER (is_malformed) AS n_malformed,
           count(*) FILTER (NOT is_malformed AND is_fraud = 1) AS n_fraud,
           coalesce(sum({finite("amt")}) FILTER (NOT is_malformed), 0) AS amt_total
    FROM (SELECT object_name FROM raw_files) LEFT JOIN records USING (object_name) GROUP BY object_name"""

HEADER_CHECK = f"""{WITH_CSV_RECORDS}
    SELECT object_name,
           list_sort(list_filter({to_list_literal(RAW_COLUMNS)}, lambda name: name NOT IN names)) AS missing_columns,
           list_sort(list_filter(names, lambda name: NOT list_contains({to_list_literal(RAW_COLUMNS)}, name))) AS extra_columns,
           list_has_all(names, {to_list_literal([*NUMERICS, "is_fraud"])}) AS can_evaluate,
           list_has_all(names, ['category', 'amt']) AS has_box_columns
    FROM headers"""

INFERRED_TYPES = f"""{WITH_CSV_RECORDS}, column_cells AS (
        SELECT object_name, column_name, record_no, cells[place] AS cell
        FROM (SELECT object_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers)
        LEFT JOIN (FROM texts WHERE len(cells) <= len(names)) USING (object_name)
    )
    SELECT object_name, column_name,
           CASE WHEN count(record_no) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(cell, {_INTEGER_PATTERN}) AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(cell IS NULL OR regexp_full_match(cell, {_NUMBER_PATTERN})) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cell) AS n_values, count(record_no) - count(cell) AS n_null
    FROM column_cells GROUP BY object_name, column_name"""

MERGED_HISTORY = f"""{WITH_CSV_RECORDS}, target AS (
        FROM card_txns QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY row_idx DESC) = 1
    ), updates AS (
        FROM records WHERE object_name LIKE 'train/%' AND NOT is_malformed AND trans_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY stored_at DESC, object_name DESC, record_no DESC) = 1
    )
    SELECT trans_num, cc_num, category, amt, unix_time, is_fraud, object_name,
           CASE WHEN trans_num IN (SELECT trans_num FROM target) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM updates
    UNION ALL
    SELECT trans_num, cc_num, category, amt, unix_time, is_fraud, NULL, 'kept'
    FROM target ANTI JOIN updates USING (trans_num)"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in NUMERICS
)
EXPORTED_FEATURE_ROWS = f"SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM feature_rows WHERE split_name IN ('train', 'val', 'test')"

# CSV cannot distinguish NaN or strings such as NA from null.
_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f'CASE WHEN "{name}"::VARCHAR NOT IN {_NULL_TOKENS} THEN "{name}" END AS "{name}"'
    for name in RAW_COLUMNS
)
CSV_ROUND_TRIP_TRANSACTIONS = f"SELECT {_CSV_ROUND_TRIP_COLUMNS} FROM card_txns"
