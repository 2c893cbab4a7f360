"""DuckDB reference SQL for the scaler and encoding queries."""

from cardsift.queries.inputs_sql import (
    DAY,
    KNOWN_CATEGORY,
    LATEST_VERSION,
    SCALERS,
    SERVING_FEATURE_COLUMNS,
    TRAINING_FEATURE_COLUMNS,
    finite,
    unpivot_numerics,
    own_scaler,
)
from cardsift.queries.quality_sql import DISTINCT_TRANSACTIONS
from cardsift.schema import FEATURES, NUMERICS

FITTED_SCALER = f"""
    SELECT feature, count(value) AS n_values, avg(value) AS mean,
           CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM ({unpivot_numerics(f"{DISTINCT_TRANSACTIONS} UNION ALL BY NAME SELECT NULL AS row_idx")}) GROUP BY feature"""

DAILY_SCALERS = f"""
    SELECT txn_day, feature, count(value) OVER so_far AS n_values, avg(value) OVER so_far AS mean,
           CASE WHEN min(value) OVER so_far = max(value) OVER so_far THEN 1
                ELSE stddev_pop(value) OVER so_far END AS scale
    FROM ({unpivot_numerics(f"SELECT DISTINCT *, {DAY} AS txn_day FROM card_txns")}) WHERE txn_day IS NOT NULL
    WINDOW so_far AS (PARTITION BY feature ORDER BY txn_day)
    QUALIFY row_number() OVER (PARTITION BY feature, txn_day) = 1"""

MONTHLY_DRIFT = f"""
    SELECT date_trunc('month', {DAY})::DATE AS month_start, feature, count(value) AS n_values,
           avg((value - mean) / scale) AS z_mean, stddev_pop((value - mean) / scale) AS z_deviation
    FROM ({unpivot_numerics("FROM holdout_txns")})
    JOIN (SELECT unnest(scaler, recursive := true) FROM model_versions WHERE model_version = {LATEST_VERSION}) USING (feature)
    WHERE {DAY} IS NOT NULL GROUP BY ALL"""

_Z_SCORE_COLUMNS = ", ".join(
    f"({finite(name)} - {name}_mean) / {name}_scale AS {name}" for name in NUMERICS
)
STANDARDIZED_HOLDOUT = f"SELECT row_idx, trans_num, {_Z_SCORE_COLUMNS} FROM holdout_txns, ({own_scaler(DISTINCT_TRANSACTIONS)})"

CATEGORY_VOCABULARY = f"""
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS position,
           'category_' || category AS column_name, count(*) AS n_rows, {KNOWN_CATEGORY} AS is_known
    FROM ({DISTINCT_TRANSACTIONS}) WHERE category IS NOT NULL GROUP BY category"""

HOLDOUT_INDICATORS = f"""
    SELECT row_idx, list_transform(words, lambda word: (word IS NOT DISTINCT FROM category)::INTEGER) AS indicators,
           CASE WHEN list_contains(words, category) THEN 'category_' || category END AS column_name
    FROM (SELECT DISTINCT * FROM holdout_txns),
         (SELECT coalesce(list(category ORDER BY category), []) AS words FROM ({CATEGORY_VOCABULARY}))"""

TRAINING_FEATURES = f"""
    SELECT row_idx, {TRAINING_FEATURE_COLUMNS}, is_fraud
    FROM ({DISTINCT_TRANSACTIONS}), ({own_scaler(DISTINCT_TRANSACTIONS)})"""

SERVING_FEATURES = f"SELECT row_idx, {SERVING_FEATURE_COLUMNS} FROM holdout_txns, ({SCALERS}) WHERE model_version = {LATEST_VERSION}"

_SIGNATURE_COLUMNS = ", ".join(
    name if name in NUMERICS else f"coalesce({name}, 0) AS {name}" for name in FEATURES
)
FEATURES_IN_SIGNATURE = f"SELECT line_no, {_SIGNATURE_COLUMNS} FROM feature_rows"
