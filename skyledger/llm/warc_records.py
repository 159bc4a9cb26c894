"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Record:
    """A decoded record: WARC header ``fields`` keyed by lowercase name, and the ``payload`` after the HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def encode_record(
    fields: Mapping[str, object], content_block: bytes, level: int
) -> bytes:
    """Encode one record as a gzip member, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        [_VERSION, *lines, f"Content-Length: {len(content_block)}"]
    ).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + content_block + _HEADER_TERMINATOR,
        level,
        _GZIP_WBITS,
    )


def http_head(content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML body of ``content_length`` bytes."""
    lines = (
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {content_length}",
    )
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def decode_record(gzip_member: bytes) -> Record:
    """Decode a response or revisit record. Raises ``ValueError`` on corrupt data or a payload digest mismatch."""
    try:
        header, _, remainder = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _HEADER_TERMINATOR
        )
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", 0))
    if (
        not version.startswith("WARC/")
        or remainder[content_length:] != _HEADER_TERMINATOR
    ):
        raise ValueError("not one whole WARC record")
    payload = remainder[:content_length].partition(_HEADER_TERMINATOR)[2]
    expected_digest = fields.get("warc-payload-digest")
    if (
        fields.get("warc-type") == "response"
        and expected_digest != f"sha256:{hashlib.sha256(payload).hexdigest()}"
    ):
        raise ValueError("the payload does not have the digest that its record states")
    return Record(fields, payload)
