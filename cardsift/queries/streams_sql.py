"""DuckDB SQL batch queries that compute the streaming jobs' final results from the full tables."""

from cardsift.queries.ingestion_sql import LOAD_TOTALS_BY_OBJECT
from cardsift.queries.inputs_sql import (
    METRICS,
    OUTCOME_COUNTS,
    VALID_REQUEST,
    build_latest_scoring_query,
)

_VALID_SCORED = build_latest_scoring_query(
    f"SELECT DISTINCT * FROM score_requests WHERE {VALID_REQUEST}"
)

LOAD_TOTALS_BY_DAY = f"""
    SELECT stored_at::DATE AS stored_day, count(*) AS n_objects, count(*) FILTER (is_csv) AS n_csv_objects,
           sum(n_loaded)::BIGINT AS n_loaded, sum(n_malformed)::BIGINT AS n_malformed, sum(n_fraud)::BIGINT AS n_fraud
    FROM ({LOAD_TOTALS_BY_OBJECT}) JOIN raw_files USING (object_name) GROUP BY stored_day"""

REQUEST_PREDICTIONS = f"""
    SELECT request_id, coalesce(predicted_label, 'Invalid') AS verdict, predicted, probability
    FROM (SELECT DISTINCT request_id FROM score_requests) LEFT JOIN ({_VALID_SCORED}) USING (request_id)"""

DAILY_FRAUD_BY_CATEGORY = f"""
    SELECT requested_at::DATE AS request_day, category, count(*) AS n_requests, sum(predicted)::BIGINT AS n_fraud,
           avg(predicted) AS fraud_share
    FROM ({_VALID_SCORED}) GROUP BY request_day, category"""

CARD_ALERTS = f"""
    SELECT cc_num, count(*) OVER card AS n_alerts, sum(amt) OVER card AS alert_amt,
           trans_num AS last_trans_num, unix_time AS last_unix_time
    FROM ({build_latest_scoring_query("SELECT DISTINCT * FROM holdout_txns")}) WHERE cc_num IS NOT NULL AND predicted = 1
    WINDOW card AS (PARTITION BY cc_num)
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY unix_time DESC NULLS LAST, row_idx DESC) = 1"""

_LATEST_TRANSACTIONS = "FROM holdout_txns QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY row_idx DESC) = 1"
METRICS_AFTER_CORRECTIONS = f"""
    SELECT count(*) AS n_transactions, count(*) - count(predicted) FILTER (is_fraud IN (0, 1)) AS n_skipped,
           {OUTCOME_COUNTS}, {METRICS}
    FROM ({build_latest_scoring_query(_LATEST_TRANSACTIONS)})"""
