"""Tests for WARC parsing and revisit resolution. All archives, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

from cardsift.llm.revisits import find_latest_prior_events, resolve_revisits
from cardsift.llm.warc import parse_warc, read_warc
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_records

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
PAGE_URL = "http://example.org/a?x=1&y=2"
EQUIVALENT_PAGE_URL = "HTTP://Example.org:80/a?y=2&x=1#top"


def make_warc_record(name, kind, minutes, block, uri=PAGE_URL, extra=""):
    warc_date = (
        "yesterday"
        if minutes is None
        else f"{START + timedelta(minutes=minutes):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_headers = f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nwarc-date: {warc_date}\r\n{extra}"
    warc_headers += f"WARC-Target-URI: <{uri}>\r\n" if uri else ""
    return (
        f"WARC/1.1\r\n{warc_headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(name, minutes, headers, body=b"body", status=200, **fields):
    return make_warc_record(
        name,
        "response",
        minutes,
        f"HTTP/1.1 {status} OK\r\n{headers}\r\n\r\n".encode() + body,
        **fields,
    )


def make_revisit_record(name, minutes, headers, **fields):
    return make_warc_record(
        name,
        "revisit",
        minutes,
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode(),
        **fields,
    )


def parse_warc_files(spark, *files):
    return parse_warc(table(spark, zip(files), "content binary"))


def test_reads_uncompressed_gzipped_and_corrupt_files(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 50_000
    response = make_response_record("a", 0, "X-Long: one\r\n two", body)
    warcinfo = make_warc_record("b", "warcinfo", None, b"software: none")
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(response) + gzip.compress(warcinfo)
    )
    page, info = collect_records(read_warc(spark, str(tmp_path)))
    assert (
        page["target_uri"],
        page["warc_date"],
        page["http_status"],
        page["payload"],
    ) == (PAGE_URL, START, 200, body)
    assert page["headers"] == [{"name": "X-Long", "value": "one two"}]
    assert (info["warc_date"], info["headers"], info["payload"]) == (
        None,
        None,
        b"software: none",
    )
    rows = parse_warc_files(
        spark,
        None,
        b"",
        warcinfo + response[:-99],
        b"<html>",
        gzip.compress(response)[:-99],
        warcinfo,
    ).collect()
    assert [(row.record_id, bool(row.error)) for row in rows] == [
        ("b", False),
        *[(None, True)] * 3,
        ("b", False),
    ]


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(4)
    probes, events = (
        [
            (
                rng.choice("hhhhab"),
                START + timedelta(minutes=rng.randrange(-300, 900, 10)),
            )
            for _ in range(n_rows)
        ]
        for n_rows in (300, 40)
    )
    expected = {
        (url, time, max((t for u, t in events if u == url and t < time), default=None))
        for url, time in probes
    }
    input_dfs = [
        table(spark, rows, "url string, warc_date timestamp")
        for rows in (probes, events)
    ]
    actual = collect_records(find_latest_prior_events(*input_dfs))
    assert (
        len(actual) == len(expected)
        and {tuple(row.values()) for row in actual} == expected
    )


def test_revisits_resolve_to_latest_full_response_when_validators_match(
    spark, either_join
):
    new_response = make_response_record(
        "new",
        100,
        'Content-Type: text/html\r\nETag: "2"\r\nLast-Modified: May\r\nExpires: 0',
        b"new body",
    )
    files = [
        make_response_record("old", 0, 'ETag: "1"', b"old body"),
        make_response_record("also new", 100, 'ETag: "tie"'),
        new_response,
        new_response,
        make_response_record("partial", 110, 'ETag: "3"', status=206),
        make_response_record(
            "cut", 120, 'ETag: "3"', extra="WARC-Truncated: length\r\n"
        ),
        make_revisit_record("too early", 0, 'ETag: "1"'),
        make_revisit_record("same instant", 100, 'ETag: "1"'),
        make_revisit_record(
            "weak",
            130,
            'etag: W/"2"\r\nContent-Type: evil\r\nExpires: 9',
            uri=EQUIVALENT_PAGE_URL,
        ),
        make_revisit_record("stale", 5000, 'ETag: "1"\r\nLast-Modified: May'),
        make_revisit_record("unverifiable", 50, "Last-Modified: May"),
        *[make_revisit_record("by date", 5000, "Last-Modified: May")] * 5,
        make_revisit_record("elsewhere", 130, 'ETag: "2"', uri="http://example.org/b"),
        make_revisit_record("no uri", 130, 'ETag: "2"', uri=None),
        make_revisit_record("no date", None, 'ETag: "2"'),
        b"damaged",
    ]
    rows = resolve_revisits(
        with_conflicting_columns(
            parse_warc_files(spark, *files), "url", "stored", "outcome"
        )
    ).collect()
    assert len(rows) == 13
    assert {
        row.record_id: (row.outcome, row.response_id, row.payload) for row in rows
    } == {
        **dict.fromkeys(
            ["too early", "elsewhere", "no uri", "no date"],
            ("no_earlier_response", None, None),
        ),
        "same instant": ("resolved", "old", b"old body"),
        "weak": ("resolved", "new", b"new body"),
        "by date": ("resolved", "new", b"new body"),
        "stale": ("validator_mismatch", "new", None),
        "unverifiable": ("validator_mismatch", "old", None),
    }
    (merged_headers,) = (row.headers for row in rows if row.record_id == "weak")
    assert merged_headers == [
        ("Content-Type", "text/html"),
        ("Last-Modified", "May"),
        ("etag", 'W/"2"'),
        ("Expires", "9"),
    ]


def test_empty_archive_has_no_revisits(spark):
    assert resolve_revisits(parse_warc_files(spark)).collect() == []
