"""DuckDB SQL equivalents of the reporting queries."""

from cardsift.queries.inputs_sql import (
    DAY,
    EVALUATED_HOLDOUT,
    METRICS,
    LATEST_VERSION,
    OUTCOME_COUNTS,
    SCORED_HOLDOUT,
    build_latest_scoring_query,
)

SUMMARY_METRICS = f"""
    SELECT {LATEST_VERSION} AS model_version, count(*) AS n_rows, count(*) - count(predicted) AS n_unscored,
           count(*) FILTER (predicted = 1) AS n_flagged, {OUTCOME_COUNTS}, {METRICS}
    FROM ({build_latest_scoring_query("FROM holdout_txns")})"""

FORMATTED_METRICS = f"""
    SELECT *, printf('%.4f', value) AS value_text
    FROM (SELECT unnest(['accuracy', 'recall', 'f1']) AS metric, unnest([accuracy, recall, f1]) AS value
          FROM ({SUMMARY_METRICS}))"""

CONFUSION_MATRIX = f"""
    SELECT is_fraud AS actual, predicted, count(row_idx) AS n_rows
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(is_fraud, predicted)
    LEFT JOIN ({EVALUATED_HOLDOUT}) USING (is_fraud, predicted) GROUP BY ALL"""

LABEL_DISTRIBUTION = f"""
    SELECT predicted_label, n_rows, n_rows / total AS share,
           printf('%.1f%%', floor(1000 * n_rows / total + 0.5) / 10) AS share_text
    FROM (SELECT predicted_label, count(*) AS n_rows, sum(count(*)) OVER () AS total
          FROM ({SCORED_HOLDOUT}) GROUP BY predicted_label)"""

FRAUD_BY_CATEGORY = f"""
    SELECT category, count(*) AS n_fraud, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS count_rank
    FROM ({SCORED_HOLDOUT}) WHERE predicted = 1 AND category IS NOT NULL GROUP BY category"""

_WITH_OUTLIER_SIDES = f"""
    WITH plotted AS MATERIALIZED (FROM ({SCORED_HOLDOUT}) WHERE category IS NOT NULL), boxes AS (
        SELECT category, predicted_label, quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.5) AS median,
               quantile_cont(amt, 0.75) AS q3
        FROM plotted GROUP BY ALL
    ), sides AS (
        SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - amt > 1e-9 THEN 'low'
                       WHEN amt - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS side
        FROM plotted JOIN boxes USING (category, predicted_label)
    )"""

BOX_STATISTICS = f"""{_WITH_OUTLIER_SIDES}
    SELECT category, predicted_label, count(*) AS n_rows, q1, median, q3,
           least(q1, min(amt) FILTER (side IS NULL)) AS whisker_low,
           greatest(q3, max(amt) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
    FROM sides GROUP BY category, predicted_label, q1, median, q3"""

AMOUNT_OUTLIERS = f"""{_WITH_OUTLIER_SIDES}
    SELECT row_idx, trans_num, category, predicted_label, amt, side FROM sides WHERE side IS NOT NULL"""

METRICS_BY_CATEGORY = f"SELECT category, {OUTCOME_COUNTS}, {METRICS} FROM ({EVALUATED_HOLDOUT}) GROUP BY category"

METRICS_BY_DAY = f"""
    WITH days AS MATERIALIZED (
        SELECT {DAY} AS txn_day, {OUTCOME_COUNTS}, {METRICS}
        FROM ({EVALUATED_HOLDOUT}) WHERE txn_day IS NOT NULL GROUP BY txn_day
    )
    SELECT *, (SELECT coalesce(sum(tp) / nullif(sum(tp + fn), 0), 0) FROM days week
               WHERE week.txn_day BETWEEN days.txn_day - 6 AND days.txn_day) AS recall_7d
    FROM days"""

METRICS_BY_CARD = f"""
    SELECT cc_num, {OUTCOME_COUNTS}, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(sum(amt) FILTER (is_fraud = 1 AND predicted = 1), 0) AS caught_amt,
           coalesce(sum(amt) FILTER (is_fraud = 1 AND predicted = 0), 0) AS missed_amt
    FROM ({EVALUATED_HOLDOUT}) GROUP BY cc_num"""

THRESHOLD_SWEEP = f"""
    SELECT cutoff_percent::INTEGER AS cutoff_percent, {OUTCOME_COUNTS}, {METRICS}
    FROM (SELECT cutoff_percent, is_fraud, (probability > cutoff_percent / 100)::INTEGER AS predicted
          FROM range(1, 100) cutoffs(cutoff_percent) LEFT JOIN ({EVALUATED_HOLDOUT}) ON true)
    GROUP BY cutoff_percent"""
