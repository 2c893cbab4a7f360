"""Streaming jobs that monitor the served model on the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.models.scoring import score
from cardsift.models.versions import ModelVersion
from cardsift.operators.evaluation import OUTCOME_CONDITIONS, METRICS, OUTCOMES
from cardsift.schema import BIGINT, DOUBLE, struct
from cardsift.sources.versioned import VersionedTable
from cardsift.streaming.repeats import deduplicate_stream, keep_latest_per_partition
from cardsift.streaming.sinks import Destination, LiveTable

_COUNT_COLUMNS = ("n_skipped", *OUTCOMES)
_TOTALS_SCHEMA = struct(
    n_transactions=BIGINT,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    accuracy=DOUBLE,
    recall=DOUBLE,
    f1=DOUBLE,
)


def maintain_card_alerts(
    transactions: DataFrame, version: ModelVersion, destination: Destination
) -> LiveTable:
    """Maintain one record per card with predicted fraud: alert count, total amount and latest flagged transaction.

    Rows are scored before deduplication, so only alerts are shuffled and stored in state.
    """
    alerts_df = score(transactions.filter("cc_num IS NOT NULL"), version).filter(
        "predicted = 1"
    )
    card_alerts_df = (
        deduplicate_stream(
            alerts_df.selectExpr("row_idx", "cc_num", "amt", "unix_time", "trans_num"),
            "row_idx",
        )
        .groupBy("cc_num")
        .agg(
            F.expr("count(*) AS n_alerts"),
            F.expr("sum(amt) AS alert_amt"),
            F.expr("max(struct(unix_time, row_idx, trans_num)) AS latest"),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.trans_num AS last_trans_num",
            "latest.unix_time AS last_unix_time",
        )
    )
    return destination.upsert(card_alerts_df, "card_alerts", "cc_num")


def maintain_metrics(
    transactions: DataFrame, version: ModelVersion, destination: Destination
) -> LiveTable:
    """Maintain evaluation metrics using the row with the highest ``row_idx`` for each transaction.

    Spark's keyed state stores the row index, outcome and batch timestamp of each delivery of a transaction. The
    highest delivery from earlier batches gives the previous outcome, and the highest overall gives the new one.
    These transitions are applied to the totals as deltas, so a batch's cost doesn't depend on other transactions.
    """
    totals = VersionedTable(
        transactions.sparkSession, f"{destination.folder}/metrics", _TOTALS_SCHEMA
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_COUNT_COLUMNS.index(name)}"
        for name, condition in OUTCOME_CONDITIONS.items()
    )
    outcome_expr = (
        f"CASE {when_clauses} ELSE {_COUNT_COLUMNS.index('n_skipped')} END AS tally"
    )
    outcomes_df = score(transactions, version).selectExpr(
        "trans_num", "coalesce(row_idx, -1) AS row_idx", outcome_expr
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same if the batch is replayed.
    deliveries_df = keep_latest_per_partition(
        outcomes_df, "trans_num", "row_idx"
    ).withColumn("batch", F.current_timestamp())
    history_df = deliveries_df.groupBy("trans_num").agg(
        F.expr("collect_set(struct(row_idx, tally, batch)) AS deliveries")
    )
    transitions_df = history_df.withColumn("now", F.current_timestamp()).selectExpr(
        "array_max(filter(deliveries, delivery -> delivery.batch != now)).tally AS out_of",
        "array_max(deliveries).tally AS `into`",
    )

    def update_totals(batch_df: DataFrame, tag: str) -> None:
        delta_exprs = [
            f"bigint(`into` <=> {i}) - bigint(out_of <=> {i}) AS {name}"
            for i, name in enumerate(_COUNT_COLUMNS)
        ]
        totals.replace(
            _aggregate_counts(
                batch_df.selectExpr(*delta_exprs).union(
                    totals.read().selectExpr(*_COUNT_COLUMNS)
                )
            ),
            tag,
        )

    return LiveTable(
        destination.each_batch_once(transitions_df, totals, update_totals, "update"),
        lambda: _aggregate_counts(totals.read()),
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    totals_df = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _COUNT_COLUMNS)
    )
    return totals_df.selectExpr(
        f"{' + '.join(_COUNT_COLUMNS)} AS n_transactions", "*", *METRICS
    )
