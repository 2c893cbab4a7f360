"""DuckDB reference SQL for the data quality queries."""

from cardsift.queries.inputs_sql import (
    KNOWN_CATEGORY,
    PAYLOADS,
    VALID_REQUEST,
    all_finite,
    finite,
    to_list_literal,
)
from cardsift.schema import FEATURES, INDICATORS, INPUTS, LABEL, NUMERICS

_EXPORTS = ("card_txns", "holdout_txns")
_VALIDITY_CHECKS = {
    **{name: f"isfinite({name}::DOUBLE)" for name in NUMERICS},
    "gender": "gender IN ('F', 'M')",
    "category": KNOWN_CATEGORY,
    LABEL: "is_fraud IN (0, 1)",
}

DISTINCT_TRANSACTIONS = "SELECT DISTINCT * FROM card_txns"

TRANSACTIONS_WITHOUT_REEXPORTS = "SELECT min(row_idx) AS row_idx, * EXCLUDE (row_idx), count(*) AS n_copies FROM card_txns GROUP BY ALL"

DUPLICATE_PROFILE = " UNION ALL ".join(
    f"""(WITH contents AS (SELECT DISTINCT * EXCLUDE (row_idx) FROM {table})
    SELECT '{table}' AS source_name,
           (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
           (SELECT count(*) FROM contents) AS n_distinct_contents,
           (SELECT count(DISTINCT trans_num) FROM {table}) AS n_trans_nums,
           (SELECT count(*) FROM (SELECT 1 FROM contents GROUP BY trans_num HAVING count(*) > 1)) AS n_conflicting,
           (SELECT count(*) FROM (SELECT trans_num FROM {table} WHERE is_fraud = 0
                                  INTERSECT SELECT trans_num FROM {table} WHERE is_fraud = 1)) AS n_label_conflicts)"""
    for table in _EXPORTS
)

INPUT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_name, '{name}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({name} IS NULL) AS n_null,
               count(*) FILTER ({name} IS NOT NULL AND NOT {is_valid}) AS n_invalid,
               min({finite(name) if name in NUMERICS else "NULL::DOUBLE"}) AS min_value,
               max({finite(name) if name in NUMERICS else "NULL::DOUBLE"}) AS max_value
        FROM (SELECT DISTINCT * FROM {table})"""
    for table in _EXPORTS
    for name, is_valid in _VALIDITY_CHECKS.items()
)

_UNUSABLE = ", ".join(
    f"if({_VALIDITY_CHECKS[name]}, NULL, '{name}')"
    for name in (*NUMERICS, "gender", LABEL)
)
UNUSABLE_TRANSACTIONS = f"""
    SELECT row_idx, trans_num, list_filter([{_UNUSABLE}], lambda name: name IS NOT NULL) AS unusable_columns
    FROM ({DISTINCT_TRANSACTIONS}) WHERE len(unusable_columns) > 0"""

CLASS_COUNTS = f"""
    SELECT is_fraud, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
           max(count(*)) OVER () - count(*) AS n_to_add
    FROM ({DISTINCT_TRANSACTIONS}) WHERE is_fraud IN (0, 1) GROUP BY is_fraud"""

SPLIT_AUDIT = f"""
    SELECT split_name, is_fraud, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share_of_split,
           count(*) FILTER (NOT {all_finite(FEATURES)}) AS n_incomplete,
           count(*) FILTER (list_distinct([{", ".join(INDICATORS)}]) = [0]) AS n_no_category,
           avg({finite("amt")}) AS amt_mean, stddev_pop({finite("amt")}) AS amt_deviation
    FROM feature_rows GROUP BY split_name, is_fraud"""

ENCODING_MISMATCHES = f"""
    WITH new_rows AS (SELECT DISTINCT * FROM holdout_txns), categories AS (
        SELECT category, count(*) AS n_rows, {KNOWN_CATEGORY} AS is_known,
               category IN (SELECT category FROM card_txns WHERE category IS NOT NULL) AS is_trained
        FROM new_rows WHERE category IS NOT NULL GROUP BY category
    )
    SELECT 'gender' AS column_name, gender AS raw_value, 'null_in_training' AS gap, count(*) AS n_rows
    FROM new_rows WHERE gender IS NULL OR gender NOT IN ('F', 'M') GROUP BY gender
    UNION ALL
    SELECT 'category', category,
           CASE WHEN is_trained THEN 'training_only' WHEN is_known THEN 'serving_only' ELSE 'unseen' END, n_rows
    FROM categories WHERE NOT (is_known AND is_trained)"""

_VIOLATIONS = ", ".join(
    f"CASE WHEN {_VALIDITY_CHECKS[name]} AND {f'{name} >= 0' if name in ('amt', 'zip', 'city_pop') else 'true'} "
    f"THEN NULL ELSE '{name}' END"
    for name in INPUTS
)
REQUEST_VIOLATIONS = f"""
    SELECT request_id, list_filter([{_VIOLATIONS}], lambda name: name IS NOT NULL) AS violations,
           {VALID_REQUEST} AS is_valid
    FROM (SELECT DISTINCT * FROM score_requests)"""

SIGNATURE_CHECK = f"""
    WITH bodies AS MATERIALIZED (FROM ({PAYLOADS}) WHERE is_well_formed), sent AS (
        SELECT column_name, list_transform(cells, lambda cell_row: cell_row[place]) AS column_cells
        FROM (SELECT cells, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM bodies)
    ), expected AS (
        SELECT column_name, if(list_contains({to_list_literal(NUMERICS)}, column_name), 'double', 'bigint') AS expected_type
        FROM (SELECT unnest({to_list_literal(FEATURES)}) AS column_name)
    )
    SELECT column_name, expected_type, count(column_cells) AS n_with,
           (SELECT count(*) FROM bodies) - count(column_cells) AS n_without,
           coalesce(sum(len(list_filter(column_cells, lambda cell: json_type(cell) = 'NULL'))),
                    0)::BIGINT AS n_null_cells,
           coalesce(sum(len(list_filter(column_cells, lambda cell: TRY_CAST(cell AS DOUBLE) % 1 != 0)))
                    FILTER (expected_type = 'bigint'), 0)::BIGINT AS n_fraction_cells
    FROM sent FULL JOIN expected USING (column_name) GROUP BY column_name, expected_type"""
