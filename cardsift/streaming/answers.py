"""Streaming jobs that score individual requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.models.registry import ServingRecord
from cardsift.models.scoring import score
from cardsift.models.versions import ModelVersion
from cardsift.operators.profiling import with_violations
from cardsift.runtime import create_local_dataframe
from cardsift.sources.versioned import VersionedTable
from cardsift.streaming.repeats import deduplicate_stream
from cardsift.streaming.sinks import Destination, LiveTable


def predict_requests(requests: DataFrame, version: ModelVersion) -> DataFrame:
    """Score each request, adding its form constraint violations and a ``verdict``: Fraud, Not Fraud or Invalid."""
    validated_df = with_violations(requests)
    return score(validated_df, version).selectExpr(
        *validated_df.columns,
        f"{version.number}L AS model_version",
        "if(is_valid, predicted_label, 'Invalid') AS verdict",
        "if(is_valid, predicted, NULL) AS predicted",
        "if(is_valid, probability, NULL) AS probability",
    )


def stream_predictions(
    requests: DataFrame, version: ModelVersion, destination: Destination
) -> LiveTable:
    """Score each request once. Invalid requests are quarantined with their inputs in a separate partition."""
    return destination.append(
        predict_requests(deduplicate_stream(requests, "request_id"), version),
        "answers",
        "is_valid",
    )


def stream_predictions_with_served_model(
    requests: DataFrame, serving: ServingRecord, destination: Destination
) -> LiveTable:
    """Score each request once, using the model version being served when its micro-batch runs.

    Deployments don't require a restart. Committed predictions never change, even if their batch is
    replayed after a restart and another version has since been deployed.
    """
    deduplicated_df = deduplicate_stream(requests, "request_id")
    schema = predict_requests(
        create_local_dataframe(requests.sparkSession, [], requests.schema),
        serving.load(),
    ).schema
    table = VersionedTable(
        requests.sparkSession,
        f"{destination.folder}/answers",
        schema,
        partition_by=["is_valid"],
    )

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        table.add(predict_requests(batch_df, serving.load()), tag)

    return LiveTable(
        destination.each_batch_once(deduplicated_df, table, score_batch), table.read
    )


def count_daily_fraud(
    requests: DataFrame, version: ModelVersion, destination: Destination
) -> LiveTable:
    """Maintain running counts of valid requests and predicted frauds per day and category."""
    scored_df = score(with_violations(requests).filter("is_valid"), version)
    predictions_df = scored_df.selectExpr(
        "request_id", "date(requested_at) AS request_day", "category", "predicted"
    )
    counts_df = (
        deduplicate_stream(predictions_df, "request_id")
        .groupBy("request_day", "category")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(predicted = 1) AS n_fraud"),
        )
        .selectExpr("*", "n_fraud / n_requests AS fraud_share")
    )
    return destination.upsert(counts_df, "daily_counts", "request_day", "category")
