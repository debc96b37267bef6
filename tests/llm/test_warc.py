"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

import gzip
import hashlib
import zlib
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from termwise.llm import queries
from termwise.llm.warc import assemble_captures, read_records, write_archives
from termwise.llm.warc_format import serialize_gzip_record, parse_archive
from tests.comparing import assert_rows, settings_of
from tests.llm.corpora import run_reference_sql, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to array<string>, refers_to string"
)
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <m>\r\nWARC-Concurrent-To: <a>\r\n"
    b"WARC-Concurrent-To:\r\n <b>\r\nContent-Length: 6\r\n\r\n\r\n\r\n\xff\x00\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀"
    pages = [
        (1, "http://a.example/", large_html),
        (7, None, large_html),
        (3, "", large_html),
        (None, "u", large_html),
    ]
    pages += [
        (3, "", large_html),
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", None),
        (8, "u", ""),
    ]
    pages += [
        (9, "http://é.example/a b\r\nWARC-Type: x", embedded_warc),
        (10, "u", "ab" * 9_000_000),
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "payload", "digest", "original"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_original = (
            ("revisit", 7)
            if html == large_html and page_id != 7
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original,
                1,
            )
        )
    assert_rows(queries.archived_captures(spark, str(tmp_path)), expected)


def test_writes_one_gzip_member_per_record(spark, output):
    pages_df = spark.createDataFrame([(1, "http://a.example/", "hi")], PAGE_SCHEMA)
    write_archives(pages_df.coalesce(1), output)
    (archive,) = Path(output).glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: " + record_type]
        for record_type in (b"request", b"response", b"metadata")
    ]
    (capture,) = assemble_captures(read_records(spark, output)).collect()
    assert capture.response.payload == b"hi"
    assert capture.response.payload_digest == hashlib.sha1(b"hi").hexdigest()
    assert capture.requests[0].http_head.endswith("Host: a.example")


@pytest.mark.parametrize(
    ("name", "stored"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_third_party_archives(spark, tmp_path, name, stored):
    (tmp_path / name).write_bytes(stored(THIRD_PARTY_WARC))
    metadata, warcinfo = read_records(spark, str(tmp_path)).collect()
    assert (metadata.type, metadata.concurrent_to) == ("metadata", ["<a>", "<b>"])
    assert (metadata.payload, warcinfo.payload, warcinfo.record_id) == (
        b"\r\n\r\n\xff\x00",
        b"",
        None,
    )


def test_parsing_is_independent_of_chunk_boundaries():
    expected = list(parse_archive([THIRD_PARTY_WARC]))
    for offset in range(len(THIRD_PARTY_WARC)):
        assert (
            list(parse_archive([THIRD_PARTY_WARC[:offset], THIRD_PARTY_WARC[offset:]]))
            == expected
        )


def test_warc_like_payloads_are_preserved_across_batches_and_splits(spark, tmp_path):
    rng, expected = Random(0), []
    fragments = [
        b"WARC/",
        b"WAR",
        b"W",
        b"\r\n\r\n",
        b"\xef\xbb\xbf",
        b"\xff\x00",
        THIRD_PARTY_WARC,
    ]
    for name in ("a.warc.gz", "b.warc.gz", "c.warc"):
        sizes = [0, 5000, *rng.choices(range(40), k=100)]
        payloads = [b"".join(rng.choices(fragments, k=size)) for size in sizes]
        records = [(f"<{name}-{i}>", payload) for i, payload in enumerate(payloads)]
        content = b"".join(
            serialize_gzip_record({"WARC-Record-ID": id_}, block, 1)
            for id_, block in records
        )
        (tmp_path / name).write_bytes(
            content if name.endswith(".gz") else gzip.decompress(content)
        )
        expected += records
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with settings_of(spark, small_batch_conf):
        assert_rows(
            read_records(spark, str(tmp_path)).select("record_id", "payload"), expected
        )


def test_truncated_gzip_error_includes_file_name(spark, tmp_path):
    (tmp_path / "broken.warc.gz").write_bytes(
        (gzip.compress(THIRD_PARTY_WARC) * 2)[:-9]
    )
    with pytest.raises(Py4JJavaError, match="broken.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "content",
    [THIRD_PARTY_WARC[:127], gzip.compress(THIRD_PARTY_WARC)[:-9], b"text\r\n\r\n"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(PythonException, match="broken.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_record_links_are_resolved_bidirectionally_and_transitively(spark):
    records = [
        ("a", "response", ["asked-a"], None),
        ("asked-a", "request", None, None),
        ("note-a", "metadata", ["asked-a"], None),
        ("note-on-note", "metadata", ["note-a", None], None),
        ("b", "revisit", [], "a"),
        *[("asked-b", "request", ["b"], None)] * 2,
        ("shared", "metadata", ["a", "b"], None),
        (None, "metadata", ["b"], None),
        ("c", "revisit", [], "elsewhere"),
        ("lost", "request", ["nowhere"], None),
        ("info", "warcinfo", [], None),
        (None, None, None, None),
    ]
    records_df = with_colliding_columns(
        spark.createDataFrame(records, RECORD_SCHEMA), "capture", "record", "part"
    )
    actual = {
        row.response
        and row.response.record_id: (
            [record.record_id for record in row.requests],
            [record.record_id for record in row.metadata],
            row.original and row.original.record_id,
        )
        for row in assemble_captures(records_df).collect()
    }
    assert actual == {
        "a": (["asked-a"], ["note-a", "note-on-note", "shared"], None),
        "b": (["asked-b"], [None, "shared"], "a"),
        "c": ([], [], None),
        None: (["lost"], [], None),
    }


def test_large_capture_is_split_across_rows(spark):
    records = [("a", "response", [], None)]
    records += [(f"m{n}", "metadata", ["a"], None) for n in range(500)]
    rows = assemble_captures(
        spark.createDataFrame(records, RECORD_SCHEMA), records_per_row=100
    ).collect()
    assert sorted(row.part for row in rows) == list(range(5))
    assert len({record.record_id for row in rows for record in row.metadata}) == 500
    assert all(
        len(row.metadata) < 150 and row.response.record_id == "a" for row in rows
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_captures(spark, str(tmp_path)).collect() == []


def test_archived_captures_query_matches_reference_sql(spark, sample):
    expected = run_reference_sql("archived_captures", sample, "pages")
    assert_rows(queries.archived_captures(spark, sample), expected)
