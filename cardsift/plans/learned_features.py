"""Feature tables with a one-hot column for each category in the training data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.values import text
from cardsift.operators.dedup import deduplicate_by_key
from cardsift.operators.features import encode_for_training
from cardsift.operators.scaling import Scaler, compute_scaler_statistics
from cardsift.operators.vocabulary import fit_vocabulary, one_hot_encode_columns
from cardsift.runtime import (
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
    session_settings,
    temporary_scratch,
)
from cardsift.schema import INDICATORS, INPUTS, INT, LABEL, STRING, struct
from cardsift.sources.tables import publish

_SIGNATURE_SCHEMA = struct(position=INT, column_name=STRING, column_type=STRING)
_LEADING_COLUMNS = ("row_idx", LABEL)


def write_learned_features(
    training_df: DataFrame, exports: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Encode each export with the scaler and vocabulary fitted on ``training_df``, and return a per-feature summary.

    Writes one table per export plus ``scaler``, ``signature`` and ``summary`` to ``output_dir``, overwriting any
    previous run. Categories may differ only in case, so read the tables with ``spark.sql.caseSensitive`` enabled.
    """
    spark = training_df.sparkSession
    with session_settings(
        spark, {"spark.sql.caseSensitive": "true"}
    ), temporary_scratch(spark):
        scaler_stats, vocabulary_df = run_concurrently(
            spark,
            lambda: publish(
                compute_scaler_statistics(deduplicate_by_key(training_df, *INPUTS)),
                output_dir,
                "scaler",
            ).collect(),
            lambda: fit_vocabulary(training_df),
        )

        def write_feature_table(name: str) -> DataFrame:
            deduplicated_df = deduplicate_by_key(exports[name], *INPUTS, LABEL)
            encoded_df = encode_for_training(
                deduplicated_df,
                Scaler.from_records(scaler_stats),
                [*_LEADING_COLUMNS, "category"],
            )
            return publish(
                one_hot_encode_columns(encoded_df.drop(*INDICATORS), vocabulary_df),
                output_dir,
                name,
            )

        feature_tables = map_concurrently(spark, write_feature_table, exports)
        feature_dtypes = feature_tables[0].dtypes[len(_LEADING_COLUMNS) :]
        signature_rows = [
            dict(zip(_SIGNATURE_SCHEMA.names, (position, *feature)))
            for position, feature in enumerate(feature_dtypes)
        ]
        signature_df = publish(
            create_local_dataframe(spark, signature_rows, _SIGNATURE_SCHEMA),
            output_dir,
            "signature",
        )
        means_df = reduce(
            DataFrame.union, map(_compute_class_means, exports, feature_tables)
        ).join(signature_df, "position")
        return publish(
            means_df.select(
                "source_table", *signature_df.columns, *means_df.columns[2:5]
            ),
            output_dir,
            "summary",
        )


def _compute_class_means(name: str, table: DataFrame) -> DataFrame:
    """Compute the non-null count and per-class mean of each feature, keyed by feature position."""
    positional_names = [
        f"feature_{position}"
        for position in range(len(table.columns) - len(_LEADING_COLUMNS))
    ]
    exploded_values = F.posexplode(
        F.array(*positional_names).cast("array<double>")
    ).alias("position", "value")
    unpivoted_df = table.toDF(*_LEADING_COLUMNS, *positional_names).select(
        LABEL, exploded_values
    )
    return unpivoted_df.groupBy("position").agg(
        F.expr(f"{text(name)} AS source_table"),
        F.expr("count(value) AS n_values"),
        F.expr(f"avg(value) FILTER (WHERE {LABEL} = 0) AS honest_mean"),
        F.expr(f"avg(value) FILTER (WHERE {LABEL} = 1) AS fraud_mean"),
    )
