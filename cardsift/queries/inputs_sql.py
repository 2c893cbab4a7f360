"""SQL fragments shared by the DuckDB reference queries, independent of the Spark expressions they verify."""

from __future__ import annotations

from collections.abc import Iterable

from cardsift.schema import CATEGORIES, FEATURES, NUMERICS


def to_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal. Values are not escaped."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def finite(name: str) -> str:
    """Build an expression that casts a column to double, returning null for non-finite values."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def all_finite(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the given columns are finite."""
    return (
        "("
        + " AND ".join(f"coalesce(isfinite({name}::DOUBLE), false)" for name in columns)
        + ")"
    )


SCORABLE = all_finite(NUMERICS)
TRAINABLE = f"{SCORABLE} AND gender IN ('F', 'M') AND is_fraud IN (0, 1)"
KNOWN_CATEGORY = (
    f"coalesce(list_contains({to_list_literal(CATEGORIES)}, category), false)"
)
VALID_REQUEST = f"coalesce({SCORABLE} AND least(amt, zip, city_pop) >= 0 AND gender IN ('F', 'M') AND {KNOWN_CATEGORY}, false)"
DAY = "CASE WHEN unix_time BETWEEN 0 AND 253402300799 THEN DATE '1970-01-01' + (unix_time // 86400)::INTEGER END"
LATEST_VERSION = "(SELECT max(model_version) FROM model_versions)"
INDICATOR_COLUMNS = ", ".join(
    f"(category IS NOT DISTINCT FROM '{name}')::BIGINT AS category_{name}"
    for name in CATEGORIES
)

OUTCOME_COUNTS = """
    count(*) FILTER (is_fraud = 1 AND predicted = 1) AS tp, count(*) FILTER (is_fraud = 0 AND predicted = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND predicted = 0) AS fn, count(*) FILTER (is_fraud = 0 AND predicted = 0) AS tn"""
METRICS = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

SCALERS = (
    "SELECT model_version, "
    + ", ".join(
        f"max({stat}) FILTER (feature = '{name}') AS {name}_{stat}"
        for name in NUMERICS
        for stat in ("mean", "scale")
    )
    + " FROM (SELECT model_version, unnest(scaler, recursive := true) FROM model_versions) GROUP BY model_version"
)


def build_feature_columns(gender_expr: str) -> str:
    """Build the select list for the 22 features from raw rows with ``<numeric>_mean`` and ``<numeric>_scale``."""
    leading_columns = [
        (
            f"({finite(name)} - {name}_mean) / {name}_scale AS {name}"
            if name in NUMERICS
            else f"{gender_expr} AS gender"
        )
        for name in FEATURES[: -len(CATEGORIES)]
    ]
    return ", ".join([*leading_columns, INDICATOR_COLUMNS])


SERVING_FEATURE_COLUMNS = build_feature_columns(
    "(gender IS NOT DISTINCT FROM 'F')::BIGINT"
)
TRAINING_FEATURE_COLUMNS = build_feature_columns(
    "(CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END)::BIGINT"
)


def own_scaler(source_sql: str) -> str:
    """Build a single-row query that computes ``<numeric>_mean`` and ``<numeric>_scale`` over ``source_sql``."""
    columns = ", ".join(
        f"avg({finite(name)}) AS {name}_mean, "
        f"CASE WHEN count(DISTINCT {finite(name)}) = 1 THEN 1 ELSE stddev_pop({finite(name)}) END AS {name}_scale"
        for name in NUMERICS
    )
    return f"SELECT {columns} FROM ({source_sql})"


def unpivot_numerics(source_sql: str) -> str:
    """Build a query that unpivots the seven numeric columns into ``feature`` and ``value`` (null if not finite)."""
    values = ", ".join(map(finite, NUMERICS))
    return f"SELECT *, unnest({to_list_literal(NUMERICS)}) AS feature, unnest([{values}]) AS value FROM ({source_sql})"


def build_scoring_query(source_sql: str, are_raw: bool = True) -> str:
    """Build a query adding ``probability``, ``predicted`` and ``predicted_label`` using each row's ``model_version``."""
    features_sql = f"""SELECT id, model_version, {SERVING_FEATURE_COLUMNS}
                   FROM numbered JOIN ({SCALERS}) USING (model_version)"""
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({source_sql})),
    vectors AS MATERIALIZED (
        SELECT id, model_version, [{", ".join(FEATURES)}]::DOUBLE[] AS x
        FROM ({features_sql if are_raw else "FROM numbered"}) WHERE {all_finite(FEATURES)}
    ),
    weights AS (
        SELECT *, list_position({to_list_literal(FEATURES)}, feature) AS place
        FROM (SELECT model_version, intercept, unnest(weights, recursive := true) FROM model_versions
              WHERE family = 'logistic')
    ),
    nodes AS MATERIALIZED (
        SELECT *, list_position({to_list_literal(FEATURES)}, feature) AS place
        FROM (SELECT model_version, unnest(nodes, recursive := true) FROM model_versions WHERE family = 'forest')
    ),
    walk AS (
        SELECT id, model_version, tree_no, node_no FROM vectors JOIN nodes USING (model_version) WHERE node_no = 0
        UNION ALL
        SELECT id, model_version, tree_no, CASE WHEN x[place] <= threshold THEN left_no ELSE right_no END
        FROM walk JOIN nodes USING (model_version, tree_no, node_no) JOIN vectors USING (id, model_version)
        WHERE feature IS NOT NULL
    ),
    probabilities AS (
        SELECT id, 1 / (1 + exp(least(700, -(intercept + sum(weight * x[place]))))) AS probability
        FROM vectors JOIN weights USING (model_version) GROUP BY id, intercept
        UNION ALL
        SELECT id, avg(fraud_share) FROM walk JOIN nodes USING (model_version, tree_no, node_no)
        WHERE feature IS NULL GROUP BY id
    )
    SELECT * EXCLUDE (id), (probability > 0.5)::INTEGER AS predicted,
           CASE WHEN probability > 0.5 THEN 'Fraud' WHEN probability <= 0.5 THEN 'Not Fraud' END AS predicted_label
    FROM numbered LEFT JOIN probabilities USING (id)"""


def build_latest_scoring_query(source_sql: str, are_raw: bool = True) -> str:
    """Build a query that scores the source rows with the latest model version."""
    return build_scoring_query(
        f"SELECT *, {LATEST_VERSION} AS model_version FROM ({source_sql})", are_raw
    )


SCORED_HOLDOUT = build_latest_scoring_query(f"FROM holdout_txns WHERE {SCORABLE}")
EVALUATED_HOLDOUT = build_latest_scoring_query(
    f"FROM holdout_txns WHERE {SCORABLE} AND is_fraud IN (0, 1)"
)

# One row per payload, with its column names and data rows as lists parsed from JSON, and an ``is_well_formed`` flag.
PAYLOADS = f"""
    WITH frames AS (
        SELECT payload_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END -> '$.dataframe_split' AS frame
        FROM serving_payloads
    ), parts AS (
        SELECT *, json_extract_string(frame, '$.columns[*]') AS names, json_extract(frame, '$.data[*]') AS data_rows
        FROM frames
    )
    SELECT payload_id, names, list_transform(data_rows, lambda r: json_extract(r, '$[*]')) AS cells, coalesce(
        json_type(frame, '$.columns') = 'ARRAY' AND json_type(frame, '$.data') = 'ARRAY'
        AND len(list_filter(json_type(frame, '$.columns[*]'), lambda kind: kind != 'VARCHAR')) = 0
        AND list_unique(names) = len(names)
        AND len(list_filter(data_rows, lambda r: json_type(r) != 'ARRAY' OR json_array_length(r) != len(names)
            OR len(list_filter(json_extract(r, '$[*]'), lambda cell, place:
                list_contains({to_list_literal(FEATURES)}, names[place]) AND json_type(cell) != 'NULL'
                AND NOT (json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(TRY_CAST(cell AS DOUBLE)) < 1e15)
            )) > 0)) = 0, false) AS is_well_formed
    FROM parts"""

_CELLS = ", ".join(
    (
        f"if(list_contains(names, '{name}'), cell_row[list_position(names, '{name}')]::DOUBLE, 0) AS {name}"
        if name in NUMERICS
        else f"coalesce(trunc(cell_row[list_position(names, '{name}')]::DOUBLE), 0)::BIGINT AS {name}"
    )
    for name in FEATURES
)
PAYLOAD_FEATURES = f"""
    WITH sound AS MATERIALIZED (FROM ({PAYLOADS}) WHERE is_well_formed)
    SELECT payload_id, (place - 1)::INTEGER AS row_no, {_CELLS}
    FROM (SELECT payload_id, names, unnest(cells) AS cell_row, generate_subscripts(cells, 1) AS place FROM sound)"""
