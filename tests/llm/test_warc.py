"""Tests for WARC I/O. All sites, requests and deliberately corrupted files are synthetic."""

import gzip
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from shelfwise.llm.warc.captures import assemble_captures
from shelfwise.llm.warc.reading import read_records, with_payloads
from shelfwise.llm.warc.writing import write_captures
from tests.llm.samples import table

CAPTURES_SCHEMA = (
    "precedence long, url string, fetched_at timestamp_ntz, media_type string, payload binary, "
    "request string, metadata map<string,string>"
)
NOON = datetime(2024, 5, 6, 12)


def record(record_type, record_id, *concurrent_to, block=b"", more=()):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *more,
    ]
    lines += [f"WARC-Concurrent-To: <{linked_id}>" for linked_id in concurrent_to]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"\r\n\r\n".join([header, block, b""])


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    warc_like_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\xff" * 100_000
    payloads = [
        (1, b"x" * 1000),
        (3, b"x" * 1000),
        (2, b"x" * 1000),
        (None, b"x" * 1000),
    ]
    payloads += [
        (4, b"y" * 999),
        (5, b"y" * 999),
        (6, None),
        (7, b""),
        (8, warc_like_payload),
        (8, warc_like_payload),
    ]
    rows = [
        (
            precedence,
            f"http://a.example/{precedence}\n",
            NOON,
            "text/html",
            body,
            "GET / HTTP/1.1",
            {"n": str(precedence)},
        )
        for precedence, body in payloads
    ]
    output_dir = f"{tmp_path}/web archives"
    assert (
        write_captures(table(spark, [*rows, (None,) * 7], CAPTURES_SCHEMA), output_dir)
        == 11
    )
    captures = with_payloads(
        assemble_captures(read_records(spark, output_dir))
    ).collect()

    (null_row,) = [row for row in captures if row.target_uri is None]
    assert (
        null_row.requests,
        null_row.metadata,
        null_row.payload,
        null_row.captured_at,
    ) == ([], [], b"", None)
    captures.remove(null_row)
    actual = Counter(
        (row.metadata[0].fields[0].value, bytes(row.payload)) for row in captures
    )
    assert actual == Counter(
        (str(precedence), body or b"") for precedence, body in payloads
    )
    assert {(row.captured_at, row.requests[0].http_head) for row in captures} == {
        (NOON, "GET / HTTP/1.1")
    }
    revisits = [row for row in captures if row.response.record_type == "revisit"]
    assert sorted(
        (row.target_uri[17:], row.original.target_uri[17:]) for row in revisits
    ) == [
        ("1%0A", "3%0A"),
        ("2%0A", "3%0A"),
        ("8%0A", "8%0A"),
        ("None%0A", "3%0A"),
    ]
    with pytest.raises(FileExistsError):
        write_captures(table(spark, [], CAPTURES_SCHEMA), output_dir)


def test_resolves_record_links_bidirectionally_and_across_files(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info"),
        record("response", "a", "a-request", block=b"A", more=["X-Note: one", " two"]),
        record("request", "b-request", "b", "gone"),
        record("request", "alone", "gone"),
        record("revisit", "c", more=["WARC-Refers-To: <a>"]),
        record("revisit", "d", more=["WARC-Refers-To: <gone>"]),
        record("resource", "hot"),
    ]
    gzip_records = [
        record("metadata", "a-notes", "a-request"),
        record("request", "a-request"),
        record("response", "b", block=b"B"),
        record("response", "b", block=b"B"),
        *(record("metadata", f"note-{i}", "hot") for i in range(60)),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    assembled_df = assemble_captures(read_records(spark, str(tmp_path)), max_nested=20)
    captures = with_payloads(assembled_df).collect()
    assert {
        row.capture_id: (
            [linked.record_id for linked in row.requests + row.metadata],
            row.payload,
        )
        for row in captures
        if row.capture_id != "<hot>"
    } == {
        "<a>": (["<a-request>", "<a-notes>"], b"A"),
        "<b>": (["<b-request>"], b"B"),
        "<c>": ([], b"A"),
        "<d>": ([], None),
        "<alone>": (["<alone>"], None),
    }
    part_sizes = {
        row.part: len(row.metadata) for row in captures if row.capture_id == "<hot>"
    }
    assert (
        len(captures) == 8
        and sorted(part_sizes) == [0, 1, 2]
        and sum(part_sizes.values()) == 60
    )
    assert min(captures).response.headers["x-note"] == "one two"


def test_http_header_ends_at_first_blank_line_for_any_line_ending(spark, tmp_path):
    header = b"HTTP/1.0 200 OK"
    body = b"\n\none\r\n\r\ntwo"
    blocks = [
        header + separator + body
        for separator in (b"\r\n\r\n", b"\n\n", b"\r\n\n", b"\n\r\n")
    ]
    records = [
        record("response", i, block=block, more=["Content-Type: Application/HTTP"])
        for i, block in enumerate([*blocks, header])
    ]
    (tmp_path / "old.warc").write_bytes(b"".join(records))
    actual = sorted(with_payloads(read_records(spark, str(tmp_path))).collect())
    assert {row.http_head for row in actual} == {header.decode()}
    assert [row.payload for row in actual] == [body] * 4 + [b""]


@pytest.mark.parametrize("cut", [slice(-10), slice(3, None), slice(20)])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, cut):
    (tmp_path / "bad.warc").write_bytes(record("response", "a", block=b"x" * 50)[cut])
    with pytest.raises(PythonException, match="bad.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write_captures(table(spark, [], CAPTURES_SCHEMA), f"{tmp_path}/out") == 0
    assert (
        with_payloads(
            assemble_captures(read_records(spark, f"{tmp_path}/out"))
        ).collect()
        == []
    )
