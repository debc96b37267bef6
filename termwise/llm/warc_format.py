"""Serialize and parse web archive records (WARC 1.1, ISO 28500)."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
RECORD_START = "WARC/"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20

_HEADER_FIELD_PATTERN = re.compile(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BASE32_SHA1 = re.compile("[A-Za-z2-7]{32}")


class Record(NamedTuple):
    """A record's main fields, raw `header`, and block split into HTTP head (if any) and payload."""

    record_id: str | None
    type: str | None
    target_uri: str | None
    date: str | None
    concurrent_to: list[str]
    refers_to: str | None
    payload_digest: str | None
    header: str
    http_head: str | None
    payload: bytes


def serialize_gzip_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items()]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + BLANK_LINE, level, GZIP_WBITS)


def parse_archive(segments: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from arbitrarily split archive bytes. Raise ValueError on corrupt input."""
    chunks = (
        seg[i : i + READ_BYTES]
        for seg in segments
        for i in range(0, len(seg), READ_BYTES)
    )
    buffer = bytearray()
    header = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if header is None:
                if (end := buffer.find(BLANK_LINE)) < 0:
                    break
                header = buffer[:end].decode(errors="replace").lstrip() or None
                del buffer[: end + len(BLANK_LINE)]
                if header is None:
                    continue
                fields = _fields(header)
                content_length = int(fields["content-length"][0])
            if len(buffer) < content_length:
                break
            yield _build_record(header, fields, bytes(buffer[:content_length]))
            del buffer[:content_length]
            header = None
    if header is not None or buffer.strip():
        raise ValueError("the last record is cut short")


def _fields(header: str) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for name, value in _HEADER_FIELD_PATTERN.findall(
        _LINE_FOLD_PATTERN.sub(" ", header)
    ):
        fields.setdefault(name.lower(), []).append(value.rstrip())
    if not (
        header.startswith(RECORD_START)
        and fields.get("content-length", [""])[0].isdecimal()
    ):
        raise ValueError(f"not a record header: {header[:60]!r}")
    return fields


def _build_record(header: str, fields: dict[str, list[str]], block: bytes) -> Record:
    first_values = {name: values[0] for name, values in fields.items()}
    http_head = None
    if first_values.get("content-type", "").lower().startswith("application/http"):
        head_bytes, _, block = block.partition(BLANK_LINE)
        http_head = head_bytes.decode(errors="replace")
    digest = first_values.get("warc-payload-digest", "").rpartition(":")[2]
    if _BASE32_SHA1.fullmatch(digest):
        digest = base64.b32decode(digest, casefold=True).hex()
    return Record(
        record_id=first_values.get("warc-record-id"),
        type=first_values.get("warc-type"),
        target_uri=first_values.get("warc-target-uri"),
        date=first_values.get("warc-date"),
        concurrent_to=fields.get("warc-concurrent-to", []),
        refers_to=first_values.get("warc-refers-to"),
        payload_digest=digest.lower() or None,
        header=header,
        http_head=http_head,
        payload=block,
    )
