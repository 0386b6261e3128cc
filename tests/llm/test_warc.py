"""Tests for WARC I/O and revisit resolution. Records are synthetic; some are deliberately corrupt."""

import gzip
import random
from datetime import UTC, datetime

import pytest

from porchlight.llm.revisits import resolve_revisits
from porchlight.llm.warc import canonical_url, read_warc, write_warc
from tests.llm.made_up import add_conflicting_columns

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_type, record_id, url, timestamp, block, *fields):
    date = (
        "soon"
        if timestamp is None
        else f"{datetime.fromtimestamp(timestamp, UTC):%FT%TZ}"
    )
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    headers += [f"WARC-Date: {date}", *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block


def make_http_response(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body


def make_response_record(
    record_id, url, timestamp, *headers, status=200, body=b"body", fields=()
):
    return record(
        "response",
        record_id,
        url,
        timestamp,
        make_http_response(status, headers, body),
        *fields,
    )


def make_revisit_record(record_id, url, timestamp, *headers, fields=()):
    return record(
        "revisit",
        record_id,
        url,
        timestamp,
        make_http_response(304, headers),
        REVISIT_PROFILE_HEADER,
        *fields,
    )


def run_resolve_revisits(spark, records):
    df = spark.createDataFrame(
        [(raw_record,) for raw_record in records], "record binary"
    )
    return resolve_revisits(
        add_conflicting_columns(df, "url", "payload", "http_head")
    ).collect()


def test_canonical_urls(spark):
    expected = {
        "HTTP://User@Example.COM:80?b=2&a=1&utm_source=x#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/Path/?": "https://example.com/Path/",
        "https://example.com:80/a": "https://example.com:80/a",
        "no url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_revisit_updates_only_allowed_headers_and_preserves_payload(spark):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 100_000
    stored_headers = [
        "Content-Length: 9",
        "Vary: a",
        "vary: b",
        'ETag: "1"',
        "X-Long: one\r\n  two",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Set-Cookie: k",
        "Expires: never",
    ]
    (row,) = run_resolve_revisits(
        spark,
        [
            make_response_record(
                "r", "http://a.example/?x=1&y=2", 1, *stored_headers, body=body
            ),
            make_revisit_record(
                "v", "<HTTP://A.example:80/?y=2&x=1#z>", 2, *revisit_headers
            ),
        ],
    )
    assert (row.outcome, row.source_record_id, row.payload) == ("RESOLVED", "r", body)
    assert row.headers == [
        stored_headers[0],
        stored_headers[3],
        "X-Long: one two",
        "VARY: c",
        "Expires: never",
    ]


def test_revisit_resolution_requires_matching_validators(spark):
    cases = [
        (['ETag: "1"'], ['etag:  "1" '], (), True),
        (['ETag: "1"'], ['ETag: W/"1"'], (), True),
        (['ETag: W/"1"'], ['ETag: "1"'], (), False),
        (
            ['ETag: "1"', "Last-Modified: a"],
            ['ETag: "2"', "Last-Modified: a"],
            (),
            False,
        ),
        ([], ['ETag: "1"'], (), False),
        (["Last-Modified: a"], ["Last-Modified: a"], (), True),
        (["Last-Modified: a"], ["Last-Modified: b"], (), False),
        ([], [], ("WARC-Payload-Digest: sha1:A",), True),
        ([], [], ("WARC-Payload-Digest: sha1:B",), False),
        ([], [], ("WARC-Refers-To: another",), False),
    ]
    records = []
    digest = ["WARC-Payload-Digest: sha1:A"]
    for n, (stored_headers, revisit_headers, fields, _) in enumerate(cases):
        records.append(
            make_response_record(
                f"r{n}", f"http://a.example/{n}", 1, *stored_headers, fields=digest
            )
        )
        records.append(
            make_revisit_record(
                n, f"http://a.example/{n}", 2, *revisit_headers, fields=fields
            )
        )
    assert {
        row.record_id: (row.outcome, row.payload)
        for row in run_resolve_revisits(spark, records)
    } == {
        str(n): ("RESOLVED", b"body") if case[-1] else ("VALIDATOR_MISMATCH", None)
        for n, case in enumerate(cases)
    }


def test_matches_brute_force_with_url_skew_and_timestamp_ties(spark):
    rng = random.Random(0)
    urls = [f"http://a.example/{rng.choice([0, 0, 0, n % 20])}" for n in range(600)]
    captures = [(rng.randrange(150), f"{n:03d}", url) for n, url in enumerate(urls)]
    responses = captures[:200]
    revisits = captures[200:]
    records = [
        make_response_record(record_id, url, timestamp)
        for timestamp, record_id, url in responses
    ]
    records += [
        make_revisit_record(record_id, url, timestamp)
        for timestamp, record_id, url in revisits
    ]
    assert {
        row.record_id: row.source_record_id
        for row in run_resolve_revisits(spark, records)
    } == {
        record_id: max(
            (c for c in responses if c[2] == url and c[0] < timestamp),
            default=(0, None),
        )[1]
        for timestamp, record_id, url in revisits
    }


def test_resolve_revisits_handles_edge_case_records(spark):
    url = "http://a.example/"
    records = [
        None,
        b"",
        b"\xff garbage\r\n\r\n",
        *[make_response_record("full", url, 1, body=b"")] * 2,
        make_response_record("missing", url, 2, status=404),
        make_response_record(
            "declared short", url, 3, fields=["WARC-Truncated: length"]
        ),
        make_response_record("cut off", url, 4)[:-1],
        *[make_revisit_record("twice", url, 5)] * 2,
        record("revisit", "no block", url, 5, b"", REVISIT_PROFILE_HEADER),
        record(
            "revisit",
            "other kind",
            url,
            5,
            make_http_response(200, []),
            "WARC-Profile: x/identical",
        ),
        make_revisit_record("too early", url, 1),
        make_revisit_record("undated", url, None),
        make_revisit_record("unplaced", "", 5),
    ]
    assert sorted(
        (row.record_id, row.outcome, row.payload)
        for row in run_resolve_revisits(spark, records)
    ) == [
        ("no block", "RESOLVED", b""),
        ("too early", "NO_EARLIER_RESPONSE", None),
        *[("twice", "RESOLVED", b"")] * 2,
        ("undated", "MALFORMED", None),
        ("unplaced", "MALFORMED", None),
    ]
    assert run_resolve_revisits(spark, []) == []


def test_files_round_trip_and_corrupt_files_yield_intact_records(spark, tmp_path):
    records = [
        make_response_record(n, "http://a.example/", n, body=b"\xfe\r\n\r\nWARC/" * n)
        for n in range(9)
    ]
    write_warc(spark.createDataFrame(zip(records), "record binary"), f"{tmp_path}/out")
    assert (
        sorted(row.record for row in read_warc(spark, f"{tmp_path}/out").collect())
        == records
    )

    corrupt_dir = tmp_path / "damaged"
    corrupt_dir.mkdir()
    (corrupt_dir / "a.warc").write_bytes(b"junk\n" + b"\r\n\r\n".join(records[:3])[:-5])
    members = [gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records[3:6]]
    (corrupt_dir / "b.warc.gz").write_bytes(b"".join(members)[:-30])
    actual = sorted(row.record for row in read_warc(spark, str(corrupt_dir)).collect())
    assert actual == records[:2] + records[3:5]


@pytest.mark.parametrize("streamed", [True, False])
def test_fully_reads_large_files_with_special_characters_in_names(
    spark, tmp_path, streamed
):
    bodies = [random.Random(n).randbytes(3 << 20) for n in range(3)]
    records = [
        make_response_record(n, "http://a.example/", n, body=body)
        for n, body in enumerate(bodies)
    ]
    content = bytes(9 << 20) + b"\r\n" + b"\r\n\r\n".join(records)
    (tmp_path / "a b%20c#1.warc").write_bytes(content)
    (tmp_path / "d+e.warc.gz").write_bytes(gzip.compress(content, 1))
    (tmp_path / "empty.warc").touch()
    actual = read_warc(spark, str(tmp_path), streamed=streamed).collect()
    assert sorted(row.record for row in actual) == sorted(records * 2)
