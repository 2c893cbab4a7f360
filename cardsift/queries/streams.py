"""Streaming jobs that process all available data in a data folder. Rerun with the same ``out`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.queries.inputs import load_served_model
from cardsift.runtime import new_scratch_folder
from cardsift.sources.tables import stream_table
from cardsift.streaming import answers, intake, monitoring
from cardsift.streaming.sinks import Destination


def stream_load_raw_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load raw zone objects and return daily load totals."""
    return intake.load_objects(
        stream_table(spark, data_dir, "raw_files"), _create_destination(spark, out)
    ).drain()


def stream_dedup_txns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Drop exact duplicates from the training stream."""
    return intake.deduplicate_transactions(
        stream_table(spark, data_dir, "card_txns"), _create_destination(spark, out)
    ).drain()


def stream_scaler_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the scaler statistics from the training stream."""
    return intake.maintain_scaler(
        stream_table(spark, data_dir, "card_txns"), _create_destination(spark, out)
    ).drain()


def stream_score_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each incoming request with the served model."""
    request_stream = stream_table(spark, data_dir, "score_requests")
    scored_df = answers.stream_predictions(
        request_stream,
        load_served_model(spark, data_dir),
        _create_destination(spark, out),
    ).drain()
    return scored_df.selectExpr("request_id", "verdict", "predicted", "probability")


def stream_daily_fraud_by_category(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain running counts of valid requests and predicted frauds per day and category."""
    request_stream = stream_table(spark, data_dir, "score_requests")
    return answers.count_daily_fraud(
        request_stream,
        load_served_model(spark, data_dir),
        _create_destination(spark, out),
    ).drain()


def stream_card_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain an alert summary for each card with a predicted fraud in the holdout stream."""
    holdout_stream = stream_table(spark, data_dir, "holdout_txns")
    return monitoring.maintain_card_alerts(
        holdout_stream,
        load_served_model(spark, data_dir),
        _create_destination(spark, out),
    ).drain()


def stream_running_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the served model's metrics on the holdout stream, with corrections replacing earlier rows."""
    holdout_stream = stream_table(spark, data_dir, "holdout_txns")
    return monitoring.maintain_metrics(
        holdout_stream,
        load_served_model(spark, data_dir),
        _create_destination(spark, out),
    ).drain()


def _create_destination(spark: SparkSession, out: str | None) -> Destination:
    return Destination(out or new_scratch_folder(spark, "stream"))
