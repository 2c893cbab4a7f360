"""DuckDB SQL equivalents of the scoring queries."""

from cardsift.queries.ingestion_sql import WITH_CSV_RECORDS
from cardsift.queries.inputs_sql import (
    METRICS,
    LATEST_VERSION,
    OUTCOME_COUNTS,
    PAYLOAD_FEATURES,
    PAYLOADS,
    SCORABLE,
    to_list_literal,
    build_scoring_query,
    build_latest_scoring_query,
)
from cardsift.schema import NUMERICS

HOLDOUT_SCORES = f"""
    SELECT row_idx, trans_num, category, amt, is_fraud AS actual, probability, predicted, predicted_label
    FROM ({build_latest_scoring_query("FROM holdout_txns")})"""

_WITH_LATEST_FOREST = f"""
    FROM holdout_txns, (SELECT max(model_version) AS model_version FROM model_versions WHERE family = 'forest')
    WHERE {SCORABLE} AND model_version IS NOT NULL"""
FOREST_SCORES = f"SELECT row_idx, model_version, probability, predicted FROM ({build_scoring_query(_WITH_LATEST_FOREST)})"

_WITH_VERSION_AS_OF = """
    SELECT DISTINCT *, (SELECT max(model_version) FROM model_versions WHERE created_at <= requested_at) AS model_version
    FROM score_requests"""
SCORES_AS_OF_REQUEST = f"SELECT request_id, model_version, probability, predicted FROM ({build_scoring_query(_WITH_VERSION_AS_OF)})"

PAYLOAD_RESPONSES = f"""
    WITH answers AS (
        SELECT payload_id, list(predicted ORDER BY row_no) AS classes, sum(predicted) AS n_flagged,
               count(*) > count(predicted) AS is_incomplete
        FROM ({build_latest_scoring_query(PAYLOAD_FEATURES, are_raw=False)}) GROUP BY payload_id
    )
    SELECT payload_id,
           CASE WHEN NOT is_well_formed THEN 'malformed' WHEN is_incomplete THEN 'incomplete' ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN coalesce(classes, []) END AS predictions,
           CASE WHEN outcome = 'ok' THEN coalesce(n_flagged, 0)::INTEGER END AS n_fraud
    FROM ({PAYLOADS}) LEFT JOIN answers USING (payload_id)"""

_DISTINCT_SCORABLE = f"SELECT DISTINCT * FROM holdout_txns WHERE {SCORABLE}"
_WITH_PREVIOUS_VERSION = f"""
    SELECT *, (SELECT max(model_version) FROM model_versions WHERE model_version < {LATEST_VERSION}) AS model_version
    FROM ({_DISTINCT_SCORABLE})"""
RESCORED_HOLDOUT = f"""
    SELECT row_idx, later.model_version, later.probability, later.predicted, earlier.predicted AS previous_predicted,
           CASE later.predicted - earlier.predicted
               WHEN 1 THEN 'raised' WHEN -1 THEN 'cleared' WHEN 0 THEN 'same' ELSE 'new' END AS verdict_change
    FROM ({build_latest_scoring_query(_DISTINCT_SCORABLE)}) later
    JOIN ({build_scoring_query(_WITH_PREVIOUS_VERSION)}) earlier USING (row_idx)"""

VERSION_COMPARISON = f"""
    SELECT *, recall > 0 AND row_number() OVER (ORDER BY recall DESC, model_version) = 1 AS is_best
    FROM (SELECT model_version, family, {OUTCOME_COUNTS}, {METRICS}
          FROM (SELECT model_version, family FROM model_versions)
          LEFT JOIN ({build_scoring_query("FROM holdout_txns, (SELECT model_version FROM model_versions)")}) USING (model_version)
          GROUP BY model_version, family)"""

METRICS_BY_TEST_FILE = f"""{WITH_CSV_RECORDS}, verdicts AS (
        SELECT object_name, CASE WHEN NOT list_contains(names, 'is_fraud') THEN 'no_label'
                                 WHEN NOT list_has_all(names, {to_list_literal(NUMERICS)}) THEN 'missing_numeric'
                                 ELSE 'ok' END AS verdict
        FROM headers WHERE object_name LIKE 'test/%'
    ), judged AS (
        SELECT object_name, record_no, is_fraud, CASE WHEN NOT is_malformed THEN predicted END AS predicted
        FROM ({build_latest_scoring_query("FROM records")})
    ), figures AS (
        SELECT object_name, count(record_no) AS n_records,
               count(record_no) - count(predicted) FILTER (is_fraud IN (0, 1)) AS n_skipped, {OUTCOME_COUNTS}, {METRICS}
        FROM verdicts LEFT JOIN judged USING (object_name) WHERE verdict = 'ok' GROUP BY object_name
    )
    FROM verdicts LEFT JOIN figures USING (object_name)"""

METRICS_BY_HELD_OUT_SPLIT = f"""
    SELECT split_name, {LATEST_VERSION} AS model_version, count(line_no) AS n_rows,
           count(line_no) - count(predicted) FILTER (is_fraud IN (0, 1)) AS n_skipped, {OUTCOME_COUNTS}, {METRICS}
    FROM (VALUES ('val'), ('test')) splits(split_name)
    LEFT JOIN ({build_latest_scoring_query("FROM feature_rows", are_raw=False)}) USING (split_name) GROUP BY split_name"""
