"""Test revisit resolution on synthetic WARC records."""

import random
from datetime import datetime, timedelta

from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns
from tests.support.compare import assert_same_rows
from wardlens.llm.revisits import canonicalize_url, parse_records, resolve_revisits

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_id, url, hour, status, headers=(), payload=b"", warc=(), missing=0
) -> bytes:
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    type_headers = ["WARC-Type: response"]
    if status in (304, None):
        type_headers = [
            "WARC-Type: revisit",
            f"WARC-Profile: {REVISIT_PROFILE_PREFIX}server-not-modified",
        ]
    date = (
        "never"
        if hour is None
        else f"{(datetime(2024, 3, 9) + timedelta(hours=hour)).isoformat()}Z"
    )
    header_lines = [
        "WARC/1.1",
        *warc,
        *type_headers,
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
    ]
    terminator = b"" if missing else b"\r\n\r\n"
    return (
        "\r\n".join(
            [*header_lines, f"Content-Length: {len(http_block) + missing}", "", ""]
        ).encode()
        + http_block
        + terminator
    )


def create_parsed_df(spark, records):
    return parse_records(
        spark.createDataFrame([(record,) for record in records], "record binary")
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://user:made-up@WWW.Example.org:80": "example.org/",
        "https://example.org.:443/A/b?z=1&utm_source=x&a=2&&#top": "example.org/A/b?a=2&z=1",
        " <http://example.org:443/?gclid=1> ": "example.org:443/",
        "http://m.example.org?utmost=1": "m.example.org/?utmost=1",
        "http://[::1]:8080/a@b": "[::1]:8080/a@b",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonicalize_url("url")).collect()) == expected


def test_cache_validators_header_merging_and_edge_case_records(spark):
    payload = b"\xff\x00 not text \r\n\r\nWARC/1.1\r\n\r\n" * 20_000
    last_modified = "Last-Modified: Monday"
    response_headers = [
        'ETag: "1"',
        last_modified,
        "Content-Length: 7",
        "Vary: a",
        "VARY: b",
        "X-Note: café,\r\n\tfolded",
    ]
    revisit_headers = ['etag: W/"1"', "vary: c", "Content-Length: 0", "Set-Cookie: a"]
    records = [
        *[
            make_warc_record(
                "full", "http://example.org/", 1, 200, response_headers, payload
            )
        ]
        * 2,
        make_warc_record("error", "http://example.org/", 2, 503),
        make_warc_record(
            "cut", "http://example.org/", 3, 200, warc=["WARC-Truncated: length"]
        ),
        make_warc_record("short", "http://example.org/", 4, 200, missing=9),
        make_warc_record("undated", "http://example.org/", None, 200),
        make_warc_record("unaddressed", "nowhere", 0, 200),
        make_warc_record("weak", "https://www.example.org#x", 5, 304, revisit_headers),
        make_warc_record("by time", "http://example.org/", 5, 304, [last_modified]),
        *[make_warc_record("bare", "http://example.org/", 5, None)] * 2,
        make_warc_record(
            "other tag", "http://example.org/", 5, 304, ['ETag: "2"', last_modified]
        ),
        make_warc_record(
            "other time", "http://example.org/", 5, 304, ["Last-Modified: Friday"]
        ),
        make_warc_record("same date", "http://example.org/", 1, 304),
        make_warc_record("no date", "http://example.org/", None, 304),
        make_warc_record("no address", "nowhere", 5, 304),
        make_warc_record(
            "same digest",
            "http://example.org/",
            5,
            304,
            warc=[f"WARC-Profile: {REVISIT_PROFILE_PREFIX}identical-payload-digest"],
        ),
        *[None, b"", b"\xff\xfe junk"],
    ]
    rows = resolve_revisits(
        with_clashing_columns(create_parsed_df(spark, records), "outcome", "latest")
    ).collect()
    assert sorted(
        (row.record_id, row.outcome, row.response_id, row.payload) for row in rows
    ) == [
        *[("bare", "resolved", "full", payload)] * 2,
        ("by time", "resolved", "full", payload),
        ("no address", "no_earlier_response", None, b""),
        ("no date", "no_earlier_response", None, b""),
        ("other tag", "validator_mismatch", "full", b""),
        ("other time", "validator_mismatch", "full", b""),
        ("same date", "no_earlier_response", None, b""),
        ("weak", "resolved", "full", payload),
    ]
    weak_etag_row = next(row for row in rows if row.record_id == "weak")
    merged_headers = [
        last_modified,
        "Content-Length: 7",
        "X-Note: café, folded",
        'etag: W/"1"',
        "vary: c",
    ]
    assert (
        weak_etag_row.status,
        [": ".join(field) for field in weak_etag_row.headers],
    ) == (200, merged_headers)
    assert_clashing_columns_survive(rows)


def test_skewed_urls_match_brute_force(spark, as_if_large):
    rng = random.Random(8)
    urls = [f"http://example.org/{page}" for page in [*range(40), *[0] * 40]]
    visits = [
        (f"r{n:03d}", rng.choice(urls), rng.randrange(99), status, rng.randrange(2))
        for n, status in enumerate(rng.choices([200, 304, 404], [1, 12, 1], k=900))
    ]
    expected = []
    for record_id, url, hour, status, etag in visits:
        earlier_responses = [
            (v[2], v[0], v[4])
            for v in visits
            if v[1] == url and v[3] == 200 and v[2] < hour
        ]
        _, response_id, response_etag = max(
            earlier_responses, default=(None, None, None)
        )
        if status == 304:
            expected.append(
                (
                    record_id,
                    response_id,
                    response_id.encode() if etag == response_etag else b"",
                )
            )
    records = [
        make_warc_record(
            *visit[:4], [f"ETag: {visit[4]}"], visit[0].encode() * (visit[3] == 200)
        )
        for visit in visits
    ]
    assert_same_rows(
        resolve_revisits(create_parsed_df(spark, records)).select(
            "record_id", "response_id", "payload"
        ),
        expected,
    )


def test_nulls_in_parsed_columns_and_empty_input(spark):
    empty_df = create_parsed_df(spark, [])
    assert resolve_revisits(empty_df).collect() == []
    rows = [
        {
            "warc_type": "response",
            "url": "http://a",
            "date": datetime(2024, 1, 1),
            "status": 200,
        },
        {
            "warc_type": "revisit",
            "url": "http://a",
            "date": datetime(2024, 1, 2),
            "status": 304,
        },
        {"status": None},
    ]
    resolved_df = resolve_revisits(
        spark.createDataFrame(rows, empty_df.schema.toNullable())
    )
    assert_same_rows(
        resolved_df.select("outcome", "headers", "payload"), [("resolved", [], None)]
    )
