"""Command-line interface with one subcommand per job. All paths are options and can be any Spark-accessible path."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsift import schema
from cardsift.models.registry import (
    DEFAULT_EXPERIMENT,
    DEFAULT_MODEL,
    Registry,
    ServingRecord,
)
from cardsift.plans import inference
from cardsift.plans.daily import run_daily
from cardsift.plans.handover import Handover
from cardsift.plans.ingest import RawZone
from cardsift.plans.learned_features import write_learned_features
from cardsift.plans.load import LandedTransactions, merge_into_history
from cardsift.plans.prepare import ProcessedZone
from cardsift.plans.train import train as run_training
from cardsift.queries import (
    features,
    ingestion,
    quality,
    reporting,
    sampling,
    scoring,
    streams,
    training,
)
from cardsift.runtime import create_local_dataframe, materialize, utc_now
from cardsift.sources import csv_files
from cardsift.sources.archives import read_archive_directory
from cardsift.sources.csv_objects import filter_by_folder
from cardsift.sources.directories import read_directory
from cardsift.sources.tables import publish, read_parquet_stream
from cardsift.streaming import answers, intake, monitoring
from cardsift.streaming.sinks import Destination

MAX_DISPLAY_ROWS = 25

QUERIES = {
    name: function
    for module in (
        ingestion,
        quality,
        features,
        sampling,
        training,
        scoring,
        reporting,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each command's options are derived from its function parameters; those without a default are required.
OPTIONS = {
    "archives": {"help": "Parquet table of downloaded archives"},
    "zip_files": {
        "action": "store_true",
        "help": "--archives is a folder of .zip files instead",
    },
    "files": {"help": "folder of loose files"},
    "transactions": {"help": "raw transactions, in Parquet"},
    "csv": {
        "choices": ["multi-line", "single-line"],
        "help": "--transactions is CSV; single-line files are split",
    },
    "feed": {"help": "folder in which Parquet files arrive"},
    "raw": {"help": "folder of the raw zone"},
    "processed": {"help": "folder of the processed zone"},
    "handover": {
        "action": "store_true",
        "help": "--processed is a CSV handover, as the export command writes it",
    },
    "holdout": {"help": "later transactions, in the same format as --transactions"},
    "model_name": {
        "default": DEFAULT_MODEL,
        "help": "which of the registry's models; default: %(default)s",
    },
    "experiment": {
        "default": DEFAULT_EXPERIMENT,
        "help": "what the runs are logged under; default: %(default)s",
    },
    "registry": {"help": "folder of the run log, the models and their versions"},
    "runs": {"help": "Parquet table of training runs"},
    "versions": {"help": "Parquet table of model versions"},
    "serving": {"help": "folder of the serving record"},
    "progress": {"help": "folder in which finished stages are noted"},
    "out": {"help": "folder for the results"},
    "data": {"help": "data folder with one <table>.parquet per input table"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "day": {"type": date.fromisoformat, "help": "day of the run; today by default"},
    "job_id": {"type": int, "help": "id under which a retry is recognised"},
    "interval": {
        "help": "keep running and look for input this often, such as '30 seconds'"
    },
    **{
        name: {"type": int if schema.RAW_TYPES[name] == schema.BIGINT else float}
        for name in schema.NUMERICS
    },
    "gender": {"help": "F or M"},
    "category": {"help": f"one of: {', '.join(schema.CATEGORIES)}"},
}

COMMANDS: list[Callable[..., DataFrame]] = []


def command(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(job)
    return job


@command
def ingest(
    spark: SparkSession, archives: str, raw: str, zip_files: bool = False
) -> DataFrame:
    """Extract archives into the raw zone."""
    zone = RawZone(spark, raw)
    zone.ingest(_read_archives(spark, archives, zip_files))
    return zone.listing()


@command
def land(spark: SparkSession, files: str, raw: str) -> DataFrame:
    """Copy a directory tree into the raw zone."""
    zone = RawZone(spark, raw)
    zone.store(read_directory(spark, files))
    return zone.listing()


@command
def load(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Load the raw zone's CSV files into a typed table."""
    landed = LandedTransactions(spark, out)
    landed.load(RawZone(spark, raw).objects())
    return landed.totals_by_object()


@command
def merge(
    spark: SparkSession,
    raw: str,
    out: str,
    transactions: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Upsert the raw zone's training files into the history table, optionally initialised from --transactions."""
    initial_df = (
        _read_transactions(spark, transactions, csv, out) if transactions else None
    )
    history_df = merge_into_history(
        filter_by_folder(RawZone(spark, raw).objects(), "train"), out, initial_df
    )
    return history_df.groupBy("outcome").count()


@command
def prepare(
    spark: SparkSession, transactions: str, processed: str, csv: str | None = None
) -> DataFrame:
    """Preprocess raw transactions and write them to the processed zone."""
    zone = ProcessedZone(spark, processed)
    zone.prepare(
        _read_transactions(spark, transactions, csv, processed),
        is_one_export=csv is None,
    )
    return zone.counts()


@command
def export(spark: SparkSession, processed: str, out: str) -> DataFrame:
    """Export the processed zone as separate CSV datasets for the features, labels and scaler."""
    Handover(spark, out).write(*ProcessedZone(spark, processed).training_data())
    return (
        csv_files.read_exported(spark, out, "labels")
        .groupBy("split_name", schema.LABEL)
        .count()
    )


@command
def encode(
    spark: SparkSession,
    transactions: str,
    holdout: str,
    out: str,
    csv: str | None = None,
) -> DataFrame:
    """Write training and holdout features, one-hot encoding the categories found in --transactions."""
    paths = {"training": transactions, "holdout": holdout}
    datasets = {
        name: _read_transactions(spark, path, csv, f"{out}/{name}_input")
        for name, path in paths.items()
    }
    return write_learned_features(datasets["training"], datasets, out).orderBy(
        "position", "source_table"
    )


@command
def train(
    spark: SparkSession,
    processed: str,
    registry: str,
    handover: bool = False,
    job_id: int | None = None,
    model_name: str = DEFAULT_MODEL,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Tune both model families and register the best model."""
    source = Handover(spark, processed) if handover else ProcessedZone(spark, processed)
    runs_df = run_training(
        *source.training_data(),
        Registry(spark, registry, model_name, experiment),
        job_id,
    )
    return runs_df.drop("run_id")


@command
def adopt(
    spark: SparkSession,
    runs: str,
    versions: str,
    registry: str,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Import an external run log and model versions under a new model name."""
    model_registry = Registry(spark, registry, model_name)
    model_registry.start_from(spark.read.parquet(runs), spark.read.parquet(versions))
    return (
        model_registry.versions()
        .select("model_version", "family")
        .orderBy("model_version", ascending=False)
    )


@command
def register(
    spark: SparkSession, registry: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Register the best run of each completed job that has no model version yet."""
    return Registry(spark, registry, model_name).register_best_runs()


@command
def deploy(
    spark: SparkSession, registry: str, serving: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Deploy the latest registered version that has a saved model."""
    return ServingRecord(spark, serving, model_name).deploy_newest(
        Registry(spark, registry, model_name).servable()
    )


@command
def daily(
    spark: SparkSession,
    archives: str,
    raw: str,
    processed: str,
    registry: str,
    progress: str,
    day: date | None = None,
    zip_files: bool = False,
    model_name: str = DEFAULT_MODEL,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Run the ingest, prepare and train stages, resuming after the day's last completed stage."""
    return run_daily(
        _read_archives(spark, archives, zip_files),
        RawZone(spark, raw),
        ProcessedZone(spark, processed),
        Registry(spark, registry, model_name, experiment),
        progress,
        day or utc_now().date(),
    )


@command
def score(
    spark: SparkSession,
    transactions: str,
    serving: str,
    out: str,
    csv: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score transactions with the deployed model and write them with their predictions."""
    df = _read_transactions(spark, transactions, csv, out)
    scored_df = inference.write_scores(
        df, ServingRecord(spark, serving, model_name).load_for_tables(), out
    )
    return scored_df.groupBy("predicted_label").count()


@command
def report(
    spark: SparkSession,
    transactions: str,
    serving: str,
    out: str,
    csv: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score labelled transactions and write the metrics and each chart's source table."""
    df = _read_transactions(spark, transactions, csv, out)
    return inference.write_report(
        df, ServingRecord(spark, serving, model_name).load_for_tables(), out
    )


@command
def predict(
    spark: SparkSession,
    serving: str,
    model_name: str = DEFAULT_MODEL,
    **inputs: float | str,
) -> DataFrame:
    """Score a single transaction with the deployed model."""
    request_df = create_local_dataframe(spark, [inputs], schema.REQUEST_SCHEMA)
    prediction_df = answers.predict_requests(
        request_df, ServingRecord(spark, serving, model_name).load()
    )
    return prediction_df.select("verdict", "probability", "violations", "model_version")


@command
def stream_load(
    spark: SparkSession, feed: str, out: str, interval: str | None = None
) -> DataFrame:
    """Stream incoming objects into a typed table."""
    return intake.load_objects(
        read_parquet_stream(spark, feed, schema.OBJECT_SCHEMA),
        Destination(out, interval),
    ).drain()


@command
def stream_dedup(
    spark: SparkSession, feed: str, out: str, interval: str | None = None
) -> DataFrame:
    """Drop exact duplicates from the transaction stream."""
    deduped_df = intake.deduplicate_transactions(
        read_parquet_stream(spark, feed, schema.RAW_SCHEMA), Destination(out, interval)
    ).drain()
    return deduped_df.groupBy(schema.LABEL).count()


@command
def stream_scaler(
    spark: SparkSession, feed: str, out: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the scaler from the transaction stream."""
    return intake.maintain_scaler(
        read_parquet_stream(spark, feed, schema.RAW_SCHEMA), Destination(out, interval)
    ).drain()


@command
def stream_answers(
    spark: SparkSession,
    feed: str,
    serving: str,
    out: str,
    interval: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score incoming requests with the currently deployed model version."""
    requests_df = read_parquet_stream(spark, feed, schema.REQUEST_SCHEMA)
    serving_record = ServingRecord(spark, serving, model_name)
    prediction_stream = answers.stream_predictions_with_served_model(
        requests_df, serving_record, Destination(out, interval)
    )
    return prediction_stream.drain().groupBy("model_version", "verdict").count()


@command
def stream_daily_fraud(
    spark: SparkSession,
    feed: str,
    serving: str,
    out: str,
    interval: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Count incoming requests and fraud predictions by day and category."""
    requests_df = read_parquet_stream(spark, feed, schema.REQUEST_SCHEMA)
    version = ServingRecord(spark, serving, model_name).load()
    return answers.count_daily_fraud(
        requests_df, version, Destination(out, interval)
    ).drain()


@command
def stream_alerts(
    spark: SparkSession,
    feed: str,
    serving: str,
    out: str,
    interval: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Maintain one alert record for each card with predicted fraud in the transaction stream."""
    df = read_parquet_stream(spark, feed, schema.RAW_SCHEMA)
    version = ServingRecord(spark, serving, model_name).load()
    alerts_df = monitoring.maintain_card_alerts(
        df, version, Destination(out, interval)
    ).drain()
    return alerts_df.selectExpr("count(*) AS n_cards", "sum(n_alerts) AS n_alerts")


@command
def stream_metrics(
    spark: SparkSession,
    feed: str,
    serving: str,
    out: str,
    interval: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Incrementally update the deployed model's metrics from the labelled transaction stream."""
    df = read_parquet_stream(spark, feed, schema.RAW_SCHEMA)
    version = ServingRecord(spark, serving, model_name).load()
    return monitoring.maintain_metrics(df, version, Destination(out, interval)).drain()


@command
def query(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> DataFrame:
    """Run a named query on a data directory. If --out is set, save its result and output tables there."""
    query_fn = QUERIES[name]
    if out is None:
        return query_fn(spark, data)
    output_kwargs = (
        {"out": f"{out}/{name}/tables"}
        if "out" in inspect.signature(query_fn).parameters
        else {}
    )
    return publish(query_fn(spark, data, **output_kwargs), f"{out}/{name}", "result")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="cardsift", description="Card fraud detection on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            for name in (
                schema.INPUTS if parameter.name == "inputs" else [parameter.name]
            ):
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", required=is_required, **OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its summary. Set the master and resources through ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("cardsift")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    options.pop("job")(spark, **options).show(MAX_DISPLAY_ROWS, truncate=False)


def _read_archives(spark: SparkSession, path: str, zip_files: bool) -> DataFrame:
    return (
        read_archive_directory(spark, path)
        if zip_files
        else spark.read.schema(schema.ARCHIVE_SCHEMA).parquet(path)
    )


def _read_transactions(
    spark: SparkSession, path: str, csv: str | None, quarantine_dir: str
) -> DataFrame:
    if csv is None:
        return spark.read.parquet(path)
    parsed_df = materialize(
        csv_files.read_transactions_csv(spark, path, multi_line=csv == "multi-line")
    )
    publish(
        parsed_df.select("malformed_record").dropna(),
        quarantine_dir,
        "malformed_records",
    )
    return parsed_df.filter("malformed_record IS NULL").drop("malformed_record")
