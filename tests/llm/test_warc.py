"""Test WARC revisit record resolution on a synthetic crawl."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tastemate.llm.warc import canonicalize_url, parse_records, resolve_revisits
from tastemate.sources.tables import create_literal_table
from tests.llm.corpus import collect_and_check_passthrough, with_conflicting_columns

URL = "http://example.com/"


def record(
    record_id: str,
    url: str | None,
    minute: int | None,
    status: int,
    *headers: str,
    body=b"",
    more=(),
) -> bytes:
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body
    )
    warc_fields = {
        "WARC-Type": "revisit" if status == 304 else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": (
            "never"
            if minute is None
            else f"{datetime(2024, 1, 1) + timedelta(minutes=minute):%FT%TZ}"
        ),
        "Content-Length": len(http_block),
    }
    lines = [
        f"{field}: {value}" for field, value in warc_fields.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, *more, "", ""]).encode()
        + http_block
        + b"\r\n\r\n"
    )


def resolved(spark, records: list[bytes | None]) -> list[dict]:
    records_df = create_literal_table(
        spark, [(raw,) for raw in records], "record binary"
    )
    return collect_and_check_passthrough(
        resolve_revisits(
            parse_records(with_conflicting_columns(records_df, "outcome", "status"))
        )
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user@Example.COM:80": "http://example.com/",
        "<https://example.com:443/A/b?z=1&utm_source=x&a=2#top>": "https://example.com/A/b?a=2&z=1",
        "https://example.com:80/?utm_medium=x": "https://example.com:80/",
        "no url": None,
        None: None,
    }
    urls_df = create_literal_table(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_validator_matching_header_merging_and_malformed_records(spark):
    payload = b"\xff\x00binary\r\n\r\n" + b"x" * 2_000_000
    stored_headers = [
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 9",
        "vary: a",
        "Vary: b",
        "Link: <a>,\r\n <b>",
    ]
    rows = resolved(
        spark,
        [
            record("older", URL, 0, 200, 'ETag: "0"', body=b"old"),
            *[
                record(
                    "page",
                    URL,
                    1,
                    200,
                    *stored_headers,
                    body=payload,
                    more=["WARC-Payload-Digest: sha1:A"],
                )
            ]
            * 2,
            record("partial", URL, 2, 206, 'ETag: "1"', body=b"part"),
            record(
                "marked",
                URL,
                2,
                200,
                'ETag: "1"',
                body=b"part",
                more=["WARC-Truncated: length"],
            ),
            record("cut", URL, 2, 200, 'ETag: "1"', body=b"a part only")[:-9],
            record("weak", URL + "weak", 0, 200, 'ETag: W/"1"'),
            *[
                record(
                    "same",
                    "HTTP://EXAMPLE.com#x",
                    5,
                    304,
                    'etag: "1"',
                    "Vary: c",
                    "Content-Length: 0",
                )
            ]
            * 2,
            record("weaker", URL, 5, 304, 'ETag: W/"1"'),
            record("by time", URL, 5, 304, "Last-Modified: Monday"),
            record("bare", URL, 5, 304),
            record("plain", URL + "plain", 0, 200, body=payload),
            record("both bare", URL + "plain", 5, 304),
            record("older tag", URL, 5, 304, 'ETag: "0"', "Last-Modified: Monday"),
            record("other time", URL, 5, 304, "Last-Modified: Friday"),
            record(
                "other digest",
                URL,
                5,
                304,
                'ETag: "1"',
                more=["WARC-Payload-Digest: sha1:B"],
            ),
            record("stronger", URL + "weak", 5, 304, 'ETag: "1"'),
            record("no time", URL + "weak", 5, 304, "Last-Modified: Monday"),
            record("at once", URL, 0, 304, 'ETag: "0"'),
            record("no url", None, 5, 304),
            record("no date", URL, None, 304),
            b"",
            b"not a record",
            None,
        ],
    )
    ids_by_outcome = {
        row["outcome"]: sorted(
            r["record_id"] for r in rows if r["outcome"] == row["outcome"]
        )
        for row in rows
    }
    assert ids_by_outcome == {
        "resolved": ["both bare", "by time", "same", "same", "weaker"],
        "validator_mismatch": ["older tag", "other digest", "other time", "stronger"],
        "unverified": ["bare", "no time"],
        "no_original": ["at once", "no date", "no url"],
    }
    for row in rows:
        assert (row["status"], row["payload"]) == (
            (200, payload) if row["outcome"] == "resolved" else (304, b"")
        )
    merged_headers = next(row["headers"] for row in rows if row["record_id"] == "same")
    expected = [
        "Last-Modified: Monday",
        "Content-Length: 9",
        "Link: <a>, <b>",
        'etag: "1"',
        "Vary: c",
    ]
    assert [
        f"{header['name']}: {header['value']}" for header in merged_headers
    ] == expected


@pytest.fixture
def many_ranges(spark, set_limits):
    set_limits(small_table_bytes=0, hot_key_rows=10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_key_url_matches_brute_force(spark, many_ranges):
    rng = random.Random(0)
    urls = [
        URL if rng.random() < 0.7 else URL + str(rng.randrange(5)) for _ in range(500)
    ]
    events = [
        (f"{i:03}", url, rng.randrange(60), 200 if i % 25 == 0 else 304)
        for i, url in enumerate(urls)
    ]
    events = [event for event in events if event[3] == 304 or not 20 < event[2] < 50]
    events += [("tie a", URL, 20, 200), ("tie b", URL, 20, 200)]

    def find_original_id(url: str, minute: int) -> str | None:
        prior_responses = [
            (m, record_id)
            for record_id, u, m, status in events
            if status == 200 and u == url and m < minute
        ]
        return max(prior_responses, default=(None, None))[1]

    rows = resolved(
        spark,
        [
            record(*event, body=event[0].encode() * (event[3] == 200))
            for event in events
        ],
    )
    expected = {
        record_id: find_original_id(url, minute)
        for record_id, url, minute, status in events
        if status == 304
    }
    assert len(rows) == len(expected)
    assert {row["record_id"]: row["original_id"] for row in rows} == expected
    assert all(row["payload"] == (row["original_id"] or "").encode() for row in rows)


def test_each_record_is_read_once(spark):
    n_reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_reads.add(len(batch))
            yield batch

    records = [
        record(f"page {i}", f"{URL}{i}", 0, 200, body=b"%d" % i) for i in range(50)
    ]
    records_df = create_literal_table(
        spark,
        [(raw,) for raw in [*records, record("again", f"{URL}7", 1, 304)]],
        "record binary",
    )
    actual = resolve_revisits(
        parse_records(records_df.mapInArrow(count_reads, records_df.schema))
    ).collect()
    assert [(row.original_id, row.payload) for row in actual] == [("page 7", b"7")]
    assert n_reads.value == 51


def test_heavily_duplicated_records_resolve_independently_of_input_order(
    spark, many_ranges
):
    responses = [record("page", URL, 0, 200, body=body) for body in (b"one", b"two")]
    records = responses * 100 + [record("again", URL, 1, 304)] * 200
    forward, backward = (
        [row["payload"] for row in resolved(spark, ordering)]
        for ordering in (records, records[::-1])
    )
    assert forward == backward
    assert forward in ([b"one"] * 200, [b"two"] * 200)


def test_empty_table(spark):
    assert resolved(spark, []) == []
