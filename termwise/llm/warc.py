"""Write and read web archives, and assemble their records into captures.

A crawler writes a request, a response and metadata for each fetch, linked only by their
WARC-Concurrent-To fields and possibly in different archives. Assembly traverses those links using
only the ids, then joins the full records to the result once.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    md5,
    pmod,
    sha1,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termwise.errors import SourceError
from termwise.llm.texts import BATCH_SETTINGS, encode_utf8
from termwise.llm.warc_format import (
    RECORD_START,
    Record,
    serialize_gzip_record,
    parse_archive,
)
from termwise.session import run_concurrently, set_defaults
from termwise.sources.files import Location
from termwise.sources.workspace import materialize
from termwise.tasks import Batches, map_batches

MIN_REVISIT_BYTES = 1000
PAGES_PER_ARCHIVE = 20_000
RECORDS_PER_ROW = 1000
GZIP_LEVEL = 1
MAX_CONCURRENT_RENAMES = 16
BATCH_BYTES = 4 << 20

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
HTTP_CONTENT_TYPE_PREFIX = "application/http;msgtype="
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation allowed in a URI without percent-encoding.
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_MaterializeFn = Callable[[DataFrame, str], DataFrame]
_RECORD_FIELD_TYPES = {"concurrent_to": pa.list_(pa.string()), "payload": pa.binary()}
_RECORD_ARROW_SCHEMA = pa.schema(
    [(name, _RECORD_FIELD_TYPES.get(name, pa.string())) for name in Record._fields]
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each `page_id`, `url` and `html` as a capture, in a new directory of .warc.gz files.

    A capture is a request, a response with the html as its payload, and metadata with the page id.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is stored, and the others become revisit records that refer to it. Null ids sort lowest, and
    a hash of the url breaks ties. Duplicate rows write the same capture again. Null html is treated
    as empty, a null or empty url becomes about:blank, other columns are ignored, and the input may
    be empty.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select("page_id", "url", encode_utf8("html").alias("payload"))
    payloads = payloads.withColumn("digest", sha1("payload"))
    identity = md5(to_json(struct("page_id", "url", "digest", lit(date))))
    payloads = payloads.withColumn("identity", identity)
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "identity", "url")).alias("best"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .selectExpr("digest", "best.identity as original", "best.url as original_url")
    )
    captures = payloads.join(
        materialize(originals, "originals", pages.count()), "digest", "left"
    )

    def serialize(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256).to_pylist()
                yield pa.record_batch(
                    {
                        "line": [
                            _to_text_line(_serialize_capture(date, **page))
                            for page in chunk
                        ]
                    }
                )

    def rename_to_warc(name: str) -> None:
        archive = Location(spark, f"{path}/{name.removesuffix('.txt')}.warc.gz")
        Location(spark, f"{path}/{name}").rename(archive)

    lines = map_batches(captures, serialize, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(
        path, "none", lineSep="\0"
    )
    part_files = Location(spark, f"{path}/part-*.txt").matches_last_first()
    run_concurrently(
        spark,
        (partial(rename_to_warc, name) for name in part_files),
        MAX_CONCURRENT_RENAMES,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the .warc and .warc.gz files in `path`, one row per record with the `Record` fields.

    Spark decompresses a .warc.gz file as a stream and splits it at every possible record start, so
    a task holds only a batch or the longest record, regardless of archive size. A .warc file is
    loaded whole, since an input split could begin inside a payload. A corrupt archive fails the job
    with an error naming the file.
    """
    set_defaults(spark, BATCH_SETTINGS)
    gzipped = spark.read.text(path, lineSep=RECORD_START, pathGlobFilter="*.warc.gz")
    uncompressed = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc")
    segments = gzipped.select("_metadata.file_path", F.col("value").cast("binary"))
    segments = segments.union(uncompressed.select("path", "content"))
    return map_batches(
        segments,
        lambda batches: _batch_records(_parse_records(batches)),
        from_arrow_schema(_RECORD_ARROW_SCHEMA),
    )


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Return one nested row per capture: `response`, `requests`, `metadata` and `original`.

    The input requires `record_id`, `type`, `concurrent_to` and `refers_to`; each record becomes a
    struct of all its columns, whatever their names. Every response, revisit or resource record is a
    capture, including duplicates, and `original` is the record that a revisit refers to.

    A companion (a request or metadata record) is attached to each capture that it references or
    that references it; otherwise it follows a chain of companions to the nearest capture.
    Companions are deduplicated. An orphan that reaches no capture gets its own row with a null
    `response`. Other record types are dropped. To bound row size, a capture with more than about
    `records_per_row` companions is split across several rows, distinguished by `part`.
    """
    # A record without an id can still be matched through the ids that it references.
    record_key = coalesce("record_id", concat_ws(" ", "type", "concurrent_to"))
    keyed = materialize(
        records.select(record_key.alias("id"), struct("*").alias("record")), "records"
    )
    captures = keyed.where(F.col("record.type").isin(*CAPTURE_TYPES)).toDF(
        "capture", "response"
    )
    companions = keyed.where(F.col("record.type").isin(*COMPANION_TYPES))

    materialize_fn = partial(materialize, about_rows=keyed.count())
    mapping = _map_companions_to_captures(
        keyed, captures.select("capture"), companions.select("id"), materialize_fn
    )
    part_counts = mapping.groupBy("capture").agg(
        ceil(count("*") / records_per_row).alias("parts")
    )
    mapping = mapping.join(
        materialize_fn(part_counts.where("parts > 1"), "crowded"), "capture", "left"
    )
    grouped = (
        companions.join(mapping, "id", "left")
        .groupBy(
            "capture",
            pmod(xxhash64("id"), F.col("parts")).alias("part"),
            when(F.col("capture").isNull(), xxhash64("record")).alias("stray"),
        )
        .agg(array_sort(collect_set("record")).alias("companions"))
    )
    grouped = materialize_fn(grouped, "companions")
    joined = _with_originals(captures, materialize_fn).join(grouped, "capture", "left")
    joined = joined.unionByName(
        grouped.where("capture is null"), allowMissingColumns=True
    )

    def filter_companions(record_type: str) -> Column:
        return F.filter(
            coalesce("companions", array()), lambda x: x["type"] == record_type
        )

    return joined.select(
        "response",
        filter_companions("request").alias("requests"),
        filter_companions("metadata").alias("metadata"),
        "original",
        coalesce("part", lit(0)).alias("part"),
    )


def _map_companions_to_captures(
    records: DataFrame,
    captures: DataFrame,
    companions: DataFrame,
    materialize_fn: _MaterializeFn,
) -> DataFrame:
    """Map each companion `id` to its `capture` by breadth-first search from the captures."""
    references = records.select("id", explode("record.concurrent_to").alias("peer"))
    edges = references.union(references.select("peer", "id")).distinct()
    edges = materialize_fn(edges.join(companions, "id", "left_semi"), "links")
    frontier = captures.distinct().withColumn("peer", F.col("capture"))
    levels = []
    while True:
        reached = materialize_fn(
            edges.join(frontier, "peer").select("id", "capture"), "owners"
        )
        levels.append(reached)
        edges = materialize_fn(edges.join(reached, "id", "left_anti"), "links")
        if reached.isEmpty() or edges.isEmpty():
            return reduce(DataFrame.union, levels)
        frontier = reached.groupBy(F.col("id").alias("peer")).agg(
            F.min("capture").alias("capture")
        )


def _with_originals(captures: DataFrame, materialize_fn: _MaterializeFn) -> DataFrame:
    is_revisit = expr("response.type <=> 'revisit' and response.refers_to is not null")
    originals = captures.where(~is_revisit).toDF("target", "original")
    revisits = captures.where(is_revisit).withColumn(
        "target", F.col("response.refers_to")
    )
    referenced = originals.join(
        revisits.select("target").distinct(), "target", "left_semi"
    )
    referenced = materialize_fn(referenced.dropDuplicates(["target"]), "revisited")
    resolved = revisits.join(referenced, "target", "left").drop("target")
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    identity: str,
    original: str | None,
    original_url: str | None,
) -> bytes:
    """Serialize a page as request, response (or revisit) and metadata records."""
    uri = _encode_uri(url)

    def serialize_record(
        index: int, record_type: str, fields: dict[str, str], block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(identity, index),
        }
        common_fields |= {"WARC-Date": date, "WARC-Target-URI": uri}
        return serialize_gzip_record(common_fields | fields, block, GZIP_LEVEL)

    head_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head = f"{head_prefix}Content-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": f"{HTTP_CONTENT_TYPE_PREFIX}response",
    }
    if original in (None, identity):
        response = serialize_record(0, "response", fields, http_head + payload)
    else:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, 0)
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original_url)
        fields["WARC-Refers-To-Date"] = date
        response = serialize_record(0, "revisit", fields, http_head)

    link = {"WARC-Concurrent-To": _make_record_id(identity, 0)}
    target = uri.partition("#")[0]
    host = target.partition("://")[2].partition("/")[0].partition("?")[0]
    request_block = f"GET {target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    request = serialize_record(
        1,
        "request",
        link | {"Content-Type": f"{HTTP_CONTENT_TYPE_PREFIX}request"},
        request_block,
    )
    metadata_block = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    metadata = serialize_record(
        2,
        "metadata",
        link | {"Content-Type": "application/warc-fields"},
        metadata_block,
    )
    return request + response + metadata


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", URI_SAFE_CHARS)


def _make_record_id(identity: str, index: int) -> str:
    """Build a version 8 UUID from a capture's identity hash and the record's index within it."""
    groups = (
        identity[:8],
        identity[8:12],
        identity[12:15],
        identity[15:18],
        identity[18:29],
        index,
    )
    return "<urn:uuid:{}-{}-8{}-8{}-{}{}>".format(*groups)


def _to_text_line(members: bytes) -> bytes:
    """Strip the trailing zero byte from gzip members; the line separator restores it on write.

    This lets Spark's text writer write archives on any file system, using its commit protocol.
    A member ends with the most significant byte of its uncompressed size. That byte is nonzero at
    16 MB or more, in which case an empty member is appended.
    """
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _parse_records(batches: Batches) -> Iterator[Record]:
    """Parse records from (path, segment) rows, restoring the separators between segments."""
    separator = RECORD_START.encode()
    batch_columns = (
        [col.to_numpy(zero_copy_only=False) for col in batch.columns]
        for batch in batches
    )
    for path, rows in groupby(
        (row for cols in batch_columns for row in zip(*cols)), itemgetter(0)
    ):
        segments = (
            separator + segment if i else segment for i, (_, segment) in enumerate(rows)
        )
        try:
            yield from parse_archive(segments)
        except ValueError as error:
            raise SourceError(f"{path} is damaged: {error}") from error


def _batch_records(records: Iterator[Record]) -> Batches:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        if (size := size + len(record.header) + len(record.payload)) >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_ARROW_SCHEMA)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_ARROW_SCHEMA)
