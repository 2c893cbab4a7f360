"""Load CSV objects from the raw zone into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.values import finite_or_null
from cardsift.operators.dedup import get_latest_per_key
from cardsift.operators.lookup import broadcast_if_small
from cardsift.runtime import run_concurrently, materialize, temporary_scratch
from cardsift.schema import (
    BIGINT,
    LABEL,
    RAW_COLUMNS,
    RAW_TYPES,
    STRING,
    TIMESTAMP,
    struct,
)
from cardsift.sources.csv_objects import (
    FOLDER,
    IS_CSV,
    LOADED,
    MALFORMED,
    OBJECT,
    parse_objects,
)
from cardsift.sources.tables import publish
from cardsift.sources.versioned import VersionedTable

_LANDED_SCHEMA = struct(
    object_name=STRING,
    stored_at=TIMESTAMP,
    record_no=BIGINT,
    record=STRING,
    **RAW_TYPES,
    status=STRING,
)
_HISTORY_SCHEMA = struct(
    **RAW_TYPES,
    object_name=STRING,
    stored_at=TIMESTAMP,
    record_no=BIGINT,
    outcome=STRING,
)
_CHECKSUM_SCHEMA = struct(object_name=STRING, sha256=STRING)

_LOAD_COUNTS = (
    f"count_if(status = '{LOADED}') AS n_loaded",
    f"count_if(status = '{MALFORMED}') AS n_malformed",
    f"count_if(status = '{LOADED}' AND {LABEL} = 1) AS n_fraud",
)


class LandedTransactions:
    """Typed rows, quarantined records and the list of loaded objects.

    These are three partitions of one table, so a load updates them atomically. Reloading an
    object replaces all rows derived from it, even if the object is now empty.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.table = VersionedTable(
            spark,
            table_dir,
            _LANDED_SCHEMA,
            key=["object_name"],
            partition_by=["status"],
        )
        self._checksums = VersionedTable(
            spark, f"{table_dir}/checksums", _CHECKSUM_SCHEMA, ["object_name"]
        )

    def load(self, objects_df: DataFrame, tag: str = "rows") -> None:
        """Parse the objects and write only their records. Object names must be unique."""
        self.table.add(parse_objects(objects_df), tag)

    def load_changed(self, parts_df: DataFrame) -> None:
        """Incrementally load the raw zone objects that are new or changed since the last call to this method."""
        with temporary_scratch(parts_df.sparkSession):
            checksums_df = parts_df.select(*_CHECKSUM_SCHEMA.names).dropna()
            changed_df = materialize(
                checksums_df.join(
                    self._checksums.read(), _CHECKSUM_SCHEMA.names, "left_anti"
                )
            )
            self.table.upsert(
                parse_objects(
                    parts_df.join(
                        broadcast_if_small(changed_df), "object_name", "left_semi"
                    )
                )
            )
            self._checksums.upsert(changed_df)

    def rows(self) -> DataFrame:
        """Return the well-formed records, with ``object_name`` and the 23 raw columns."""
        return (
            self.table.read()
            .filter(f"status = '{LOADED}'")
            .selectExpr("object_name", *RAW_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw text of each malformed record, with its object name and record number."""
        return (
            self.table.read()
            .filter(f"status = '{MALFORMED}'")
            .selectExpr("object_name", "record_no", "record")
        )

    def totals_by_object(self) -> DataFrame:
        """Return load totals per object, for reconciliation against the source."""
        amount_expr = f"coalesce(sum({finite_or_null('amt')}) FILTER (WHERE status = '{LOADED}'), 0D) AS amt_total"
        totals_df = (
            self.table.read()
            .groupBy("object_name")
            .agg(*map(F.expr, (*_LOAD_COUNTS, amount_expr)))
        )
        return totals_df.selectExpr(
            "object_name",
            f"{FOLDER} AS folder",
            f"{IS_CSV} AS is_csv",
            *totals_df.columns[1:],
        )

    def totals_by_day(self) -> DataFrame:
        """Count objects and records by the day they were stored."""
        object_count_exprs = (
            f"count_if(status = '{OBJECT}') AS n_objects",
            f"count_if(status = '{OBJECT}' AND {IS_CSV}) AS n_csv_objects",
        )
        grouped_by_day = self.table.read().groupBy(
            F.expr("date(stored_at) AS stored_day")
        )
        return grouped_by_day.agg(*map(F.expr, (*object_count_exprs, *_LOAD_COUNTS)))


def merge_into_history(
    objects_df: DataFrame, output_dir: str, export_df: DataFrame | None = None
) -> DataFrame:
    """Upsert the objects' records into the history table by ``trans_num``, and return the table.

    A new table is initialised with the last row per transaction in ``export_df``, if given. Conflicts are
    resolved by the latest ``stored_at``, then the greatest ``object_name``, then the highest ``record_no``.
    Each row keeps these lineage columns, so merging the same or older objects again is a no-op.
    """
    spark = objects_df.sparkSession
    history = VersionedTable(
        spark, f"{output_dir}/history", _HISTORY_SCHEMA, ["trans_num"]
    )

    def init_history() -> None:
        if export_df is not None:
            history.create(
                get_latest_per_key(export_df, "trans_num", ["row_idx"]).selectExpr(
                    "*", "'kept' AS outcome"
                )
            )

    records_df, _ = run_concurrently(
        spark, lambda: _materialize_records(objects_df), init_history
    )
    is_update = f"status = '{LOADED}' AND trans_num IS NOT NULL"
    updates_df = records_df.filter(is_update).drop("status", "record")
    # On the history side, shuffle only the key and lineage columns of affected rows. Write only the changes.
    lineage_columns = ["stored_at", "object_name", "record_no"]
    existing_df = history.read(updates_df).selectExpr(
        "trans_num", *lineage_columns, "true AS is_known"
    )
    changes_df = get_latest_per_key(
        updates_df.unionByName(existing_df, allowMissingColumns=True),
        "trans_num",
        [*lineage_columns, "is_known"],
        "if(bool_or(is_known), 'updated', 'inserted') AS outcome",
    ).filter("is_known IS NULL")
    reason_expr = f"if(status = '{MALFORMED}', 'malformed', 'no trans_num') AS reason"
    rejected_df = (
        records_df.filter(f"NOT ({is_update})")
        .selectExpr("*", reason_expr)
        .drop("status")
    )
    run_concurrently(
        spark,
        lambda: history.upsert(changes_df),
        lambda: publish(rejected_df, output_dir, "set_aside"),
    )
    return history.read()


def _materialize_records(objects_df: DataFrame) -> DataFrame:
    """Parse the CSV objects and materialize the records so downstream consumers don't parse them again."""
    return materialize(parse_objects(objects_df.filter(IS_CSV)).drop("header")).filter(
        f"status != '{OBJECT}'"
    )
