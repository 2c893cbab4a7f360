"""DuckDB SQL equivalents of the model registry queries."""

SERVING_RECORD = "SELECT model_version, run_id, family FROM model_versions ORDER BY model_version DESC LIMIT 1"

NEWLY_REGISTERED_RUNS = """
    WITH best AS (
        FROM training_runs
        WHERE isfinite(val_recall) AND val_recall > 0 AND job_id NOT IN (
            SELECT job_id FROM training_runs
            WHERE run_status != 'FINISHED' OR run_id IN (SELECT run_id FROM model_versions))
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY val_recall DESC, started_at, run_id) = 1
    )
    SELECT job_id, run_id, family, val_recall,
           (SELECT coalesce(max(model_version), 0) FROM model_versions)
           + row_number() OVER (ORDER BY started_at, job_id) AS model_version
    FROM best"""
