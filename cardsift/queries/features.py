"""Queries that fit and apply the scaler and the category vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import scaling
from cardsift.operators.dedup import deduplicate_by_key
from cardsift.operators.features import (
    encode_for_serving,
    encode_for_training,
    enforce_signature,
)
from cardsift.operators.vocabulary import fit_vocabulary, one_hot_encode
from cardsift.plans.inference import unpack_payloads
from cardsift.plans.learned_features import write_learned_features
from cardsift.queries.inputs import load_served_model
from cardsift.runtime import materialize, new_scratch_folder
from cardsift.schema import FEATURES, INPUTS, LABEL, NUMERICS
from cardsift.sources.tables import publish, read_with_inferred_schema, read_table


def scaler_fit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the scaler on the training export, write its statistics, and return the stored table."""
    stats_df = scaling.compute_scaler_statistics(
        deduplicate_by_key(read_table(spark, data_dir, "card_txns"), *NUMERICS)
    )
    return publish(stats_df, out or new_scratch_folder(spark, "fitted"), "scaler")


def scaler_daily_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative scaler statistics as of the end of each day in the training export."""
    return scaling.fit_daily_scalers(
        deduplicate_by_key(
            read_table(spark, data_dir, "card_txns"), "unix_time", *NUMERICS
        )
    )


def scaler_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift in the holdout export relative to the served model's scaler."""
    return scaling.compute_monthly_drift(
        read_table(spark, data_dir, "holdout_txns"),
        load_served_model(spark, data_dir).scaler,
    )


def standardize_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the holdout export's numeric features to z-scores using the training export's statistics."""
    scaler = scaling.fit_scaler(
        deduplicate_by_key(read_table(spark, data_dir, "card_txns"), *NUMERICS)
    )
    holdout_df = read_table(spark, data_dir, "holdout_txns").selectExpr(
        "row_idx", "trans_num", *NUMERICS
    )
    return scaling.standardize(holdout_df, scaler)


def category_vocabulary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit the category vocabulary on the training export, write it, and return the stored table."""
    vocabulary_df = fit_vocabulary(
        deduplicate_by_key(read_table(spark, data_dir, "card_txns"), "category")
    )
    return publish(
        vocabulary_df, out or new_scratch_folder(spark, "fitted"), "vocabulary"
    )


def onehot_learned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the holdout export's categories using the training vocabulary."""
    vocabulary_df = materialize(
        fit_vocabulary(read_table(spark, data_dir, "card_txns"))
    )
    encoded_df = one_hot_encode(
        deduplicate_by_key(read_table(spark, data_dir, "holdout_txns"), "category"),
        vocabulary_df,
    )
    return encoded_df.drop("category")


def encode_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the deduplicated training rows as 22 features and a label, fitting the scaler on the same rows."""
    deduplicated_df = materialize(
        deduplicate_by_key(read_table(spark, data_dir, "card_txns"), *INPUTS, LABEL)
    )
    encoded_df = encode_for_training(
        deduplicated_df, scaling.fit_scaler(deduplicated_df), ["row_idx", LABEL]
    )
    return encoded_df.selectExpr("row_idx", *FEATURES, LABEL)


def export_learned_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write both exports with a one-hot column per training category, and return each feature's class means."""
    exports = {
        name: read_table(spark, data_dir, name)
        for name in ("card_txns", "holdout_txns")
    }
    return write_learned_features(
        exports["card_txns"],
        exports,
        out or new_scratch_folder(spark, "learned-features"),
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each holdout row as the 22 features the served model expects."""
    holdout_df = read_table(spark, data_dir, "holdout_txns")
    return encode_for_serving(
        holdout_df, load_served_model(spark, data_dir).scaler, ["row_idx"]
    )


def enforce_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the processed zone's features to the model's input signature, dropping the labels."""
    return enforce_signature(
        read_with_inferred_schema(spark, data_dir, "feature_rows"), ["line_no"]
    )


def enforce_payload_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse logged request payloads into the model's 22 feature columns, quarantining malformed payloads."""
    return unpack_payloads(
        read_table(spark, data_dir, "serving_payloads"),
        out or new_scratch_folder(spark, "payloads"),
    )
