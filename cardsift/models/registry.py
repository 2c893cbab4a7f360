"""Model registry: tracks the run log, version history and currently served version of each named model."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.values import is_finite, text
from cardsift.models.forest import NODES_PER_BLOCK, NODES_PER_GROUP, ForestModel
from cardsift.models.versions import ModelVersion, VersionTables, deserialize_model
from cardsift.operators.evaluation import OUTCOMES
from cardsift.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    utc_now,
)
from cardsift.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURE_SCHEMA,
    MODEL_TYPES,
    RUN_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
    get_column_types,
)
from cardsift.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

DEFAULT_MODEL = "fraud"
DEFAULT_EXPERIMENT = "default"
FINISHED = "FINISHED"

RUN_LOG_SCHEMA = struct(
    experiment=STRING,
    model_name=STRING,
    **get_column_types(RUN_SCHEMA),
    best_params=STRING,
    cv_recall=DOUBLE,
    **dict.fromkeys(OUTCOMES, BIGINT),
    is_best=BOOLEAN,
)
_VERSION_TYPES = {
    "model_name": STRING,
    "model_version": BIGINT,
    "run_id": STRING,
    "model_id": STRING,
}
_VERSION_LIST_SCHEMA = struct(**_VERSION_TYPES, created_at=TIMESTAMP, family=STRING)
_RECORD_SCHEMA = struct(**_VERSION_TYPES, **MODEL_TYPES)


def _with_model_id(versions_df: DataFrame) -> DataFrame:
    """Add a ``model_id`` to external models from run ID, version and content hash, as one run may supply several."""
    content_hash = "xxhash64(family, scaler, intercept, weights, nodes)"
    return versions_df.selectExpr(
        "*", f"concat_ws('/', run_id, model_version, hex({content_hash})) AS model_id"
    )


def _select_best_pending_runs(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    registered_df = versions_df.selectExpr("run_id", "true AS is_registered")
    jobs_df = (
        runs_df.join(registered_df, "run_id", "left")
        .groupBy("job_id")
        .agg(
            F.expr(
                f"bool_and(run_status = '{FINISHED}' AND is_registered IS NULL) AS is_waiting"
            ),
            F.expr(
                f"min_by(struct({', '.join(runs_df.columns)}), struct(-val_recall, started_at, run_id)) "
                f"FILTER (WHERE {is_finite('val_recall')} AND val_recall > 0) AS best"
            ),
        )
    )
    return jobs_df.filter("is_waiting AND best IS NOT NULL").selectExpr("best.*")
