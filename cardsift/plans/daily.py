"""The daily pipeline: ingest, prepare and train. Each stage reads the previous stage's output."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from cardsift.models.registry import Registry
from cardsift.plans.ingest import RawZone
from cardsift.plans.load import LandedTransactions
from cardsift.plans.prepare import ProcessedZone, RowCounts
from cardsift.plans.train import train
from cardsift.runtime import create_local_dataframe
from cardsift.schema import BIGINT, DOUBLE, STRING, struct
from cardsift.sources.csv_objects import filter_by_folder
from cardsift.sources.tables import publish
from cardsift.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = struct(
    n_objects=BIGINT,
    **dict.fromkeys(RowCounts._fields, BIGINT),
    best_family=STRING,
    best_val_recall=DOUBLE,
    model_version=BIGINT,
)


def run_daily(
    archives: DataFrame,
    raw_zone: RawZone,
    processed_zone: ProcessedZone,
    registry: Registry,
    progress_folder: str,
    run_date: date,
) -> DataFrame:
    """Run all stages for one date and return their metrics as a single row.

    A failed stage aborts the run. Completed stages are checkpointed under ``progress_folder``, so a rerun
    resumes from the first incomplete stage and each date registers at most one model version.
    """
    spark = archives.sparkSession
    progress = VersionedTable(
        spark, progress_folder, struct(stage=STRING, figures=STRING), ["stage"]
    )
    summary: dict[str, Any] = {}

    def run_stage_once(name: str, stage_fn: Callable[[], dict[str, Any]]) -> None:
        stage_id = f"{run_date:%Y%m%d}_{name}"
        if progress.has(stage_id):
            logger.info("Stage %s has already finished", stage_id)
            metrics_json = (
                progress.read().filter(f"stage = '{stage_id}'").first().figures
            )
        else:
            metrics_json = json.dumps(stage_fn())
            progress.upsert(
                create_local_dataframe(
                    spark,
                    [{"stage": stage_id, "figures": metrics_json}],
                    progress.schema,
                ),
                stage_id,
            )
        summary.update(json.loads(metrics_json))

    def ingest() -> dict[str, Any]:
        raw_zone.ingest(archives)
        return {"n_objects": raw_zone.listing().count()}

    def prepare() -> dict[str, Any]:
        landed = LandedTransactions(spark, f"{processed_zone.folder}/typed")
        landed.load_changed(filter_by_folder(raw_zone.objects(), "train"))
        publish(landed.quarantine(), processed_zone.folder, "malformed_records")
        return processed_zone.prepare(landed.rows(), is_one_export=False)._asdict()

    def train_and_register() -> dict[str, Any]:
        # The job ID comes from the date, so a crash between registration and checkpointing can't register twice.
        runs = train(
            *processed_zone.training_data(), registry, job_id=daily_job_id(run_date)
        )
        best_run = runs.filter("is_best").selectExpr(
            "family AS best_family", "val_recall AS best_val_recall", "model_version"
        )
        return best_row.asDict() if (best_row := best_run.first()) else {}

    run_stage_once("ingest", ingest)
    run_stage_once("prepare", prepare)
    run_stage_once("train", train_and_register)
    return create_local_dataframe(spark, [summary], SUMMARY_SCHEMA)


def daily_job_id(run_date: date) -> int:
    """Return the job ID as YYYYMMDD followed by six zeros, leaving IDs free for manual jobs between daily runs."""
    return int(f"{run_date:%Y%m%d}") * 1_000_000
