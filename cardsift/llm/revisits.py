"""Resolve "not modified" revisit records to full responses.

A revisit record has headers but no payload. It refers to the latest earlier full response for the same
canonical URL, provided that their validators match. The as-of join uses only distinct timestamps and
is bucketed by hour, so that a frequently fetched URL is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.joins import join_lookup, join_salted
from cardsift.llm.urls import canonical_url
from cardsift.runtime import materialize

# Header fields that a 304 response may update on a stored response (RFC 9110, section 15.4.5).
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

RESOLVED = "resolved"
NO_EARLIER_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"

_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND http_status IN (200, 203) AND truncated IS NULL"
)
_IS_NOT_MODIFIED = "warc_type = 'revisit' AND (endswith(profile, '/server-not-modified') OR http_status = 304)"


def find_latest_prior_events(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest earlier event time as ``response_date`` for each distinct probe ``url`` and ``warc_date``."""
    tagged = probes.selectExpr("url", "warc_date", "false AS is_event")
    tagged = tagged.union(events.selectExpr("url", "warc_date", "true"))
    agg_exprs = F.expr("max(if(is_event, warc_date, NULL)) AS event"), F.expr(
        "bool_or(NOT is_event) AS is_probe"
    )
    timestamps = tagged.dropna().groupBy("url", "warc_date").agg(*agg_exprs)
    timestamps = materialize(
        timestamps.withColumn("hour", F.expr("floor(unix_seconds(warc_date) / 3600)"))
    )

    def latest_prior_event(order_col: str, *partition_cols: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("event").over(preceding_rows)

    hourly_latest = timestamps.groupBy("url", "hour").agg(F.max("event").alias("event"))
    prior_hours = hourly_latest.select(
        "url", "hour", latest_prior_event("hour", "url").alias("from_earlier_hours")
    )
    same_hour = timestamps.withColumn(
        "from_this_hour", latest_prior_event("warc_date", "url", "hour")
    ).filter("is_probe")
    response_date = F.coalesce("from_this_hour", "from_earlier_hours").alias(
        "response_date"
    )
    return same_hour.join(prior_hours, ["url", "hour"]).select(
        "url", "warc_date", response_date
    )


def _get_header(headers_col: str, name: str) -> Column:
    return F.get(
        F.filter(headers_col, lambda header: F.lower(header["name"]) == name), 0
    )["value"]


def _validators_match() -> Column:
    """Compare the strongest validator present in both records. A revisit whose validators can't be checked fails."""
    etags = [
        _get_header(headers_col, "etag")
        for headers_col in ("headers", "stored.headers")
    ]
    last_modified = [
        _get_header(headers_col, "last-modified")
        for headers_col in ("headers", "stored.headers")
    ]
    normalized_etags = [F.regexp_replace(etag, "^W/", "") for etag in etags]
    same_digest = F.col("payload_digest") == F.col("stored.payload_digest")
    has_no_validators = etags[0].isNull() & last_modified[0].isNull()
    return F.coalesce(
        normalized_etags[0] == normalized_etags[1],
        last_modified[0] == last_modified[1],
        same_digest,
        has_no_validators,
    )


def _merge_headers() -> Column:
    """Return the stored headers that the revisit doesn't update, followed by the updated headers."""
    revisit_headers = F.coalesce("headers", F.array())
    updates = F.filter(
        revisit_headers, lambda header: F.lower(header["name"]).isin(*UPDATABLE_HEADERS)
    )

    def has_no_update(header: Column) -> Column:
        return ~F.exists(
            updates, lambda update: F.lower(update["name"]) == F.lower(header["name"])
        )

    return F.concat(
        F.filter(F.coalesce("stored.headers", F.array()), has_no_update), updates
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the `parse_warc` schema.

    ``outcome`` is ``resolved``, ``validator_mismatch`` or ``no_earlier_response``; the last also covers a
    null URI or date. ``response_id`` and ``response_date`` identify the response that was checked. Only resolved
    rows have ``http_status``, ``payload`` and the merged ``headers``. The response must be strictly earlier,
    with ties broken by the largest ``record_id``. Partial, truncated and failed responses are ignored.
    Duplicate revisits produce duplicate rows; duplicate responses don't affect the result.

    The input is scanned three times, so write it to Parquet first if it is expensive to compute.
    """
    with_url = records.withColumn("url", canonical_url(F.col("target_uri")))
    revisit_columns = (
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        "payload_digest",
        "headers",
    )
    revisits = materialize(with_url.filter(_IS_NOT_MODIFIED).select(*revisit_columns))
    responses = with_url.filter(_IS_FULL_RESPONSE)
    with_response_date = join_lookup(
        revisits,
        materialize(find_latest_prior_events(revisits, responses)),
        ["url", "warc_date"],
        "left",
    )
    stored_responses = responses.groupBy(
        "url", F.col("warc_date").alias("response_date")
    ).agg(
        F.max(
            F.struct("record_id", "http_status", "payload_digest", "headers", "payload")
        ).alias("stored")
    )
    outcome = F.when(F.col("stored").isNull(), NO_EARLIER_RESPONSE).when(
        _validators_match(), RESOLVED
    )
    joined = join_salted(
        with_response_date, stored_responses, ["url", "response_date"], "left"
    )
    is_resolved = F.col("outcome") == RESOLVED
    return joined.withColumn("outcome", outcome.otherwise(VALIDATOR_MISMATCH)).select(
        "record_id",
        "target_uri",
        "warc_date",
        "outcome",
        F.col("stored.record_id").alias("response_id"),
        "response_date",
        F.when(is_resolved, F.col("stored.http_status")).alias("http_status"),
        F.when(is_resolved, _merge_headers()).alias("headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )
