"""Serialize and parse WARC 1.1 (ISO 28500) records for web pages."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

CHUNK_BYTES = 2**20

_LINE_END = b"\r\n"
_DOUBLE_CRLF = 2 * _LINE_END
_MAX_HEADER_BYTES = 2**26
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"


class MalformedRecord(ValueError):
    """Raised when a stream contains an invalid or truncated WARC record."""


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    size: int,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record with ``payload``, or a revisit record with only the HTTP header if ``refers_to`` is set."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % size
        + _DOUBLE_CRLF
    )
    block = http_header + payload if refers_to is None else http_header
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
            if url
            else _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        original_id = _record_id(refers_to, digest)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including its terminating blank line. Return None at the end of the stream."""
    while (line := stream.readline(CHUNK_BYTES)) in (b"\n", _LINE_END):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecord(f"a record begins with {line[:20]!r}")
    header = bytearray(line)
    while not header.endswith((b"\n\r\n", b"\n\n")):
        if (
            not (line := stream.readline(CHUNK_BYTES))
            or len(header) > _MAX_HEADER_BYTES
        ):
            raise MalformedRecord("a header does not end")
        header += line
    return bytes(header)


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block described by the header ``fields`` in bounded chunks, then the record terminator."""
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise MalformedRecord("a record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
            raise MalformedRecord("a record is cut off")
        remaining -= len(chunk)
        yield chunk
    yield _DOUBLE_CRLF


def _parse_int64(value: str | None) -> int | None:
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value or "")
        and -(2**63) <= int(value) < 2**63
        else None
    )


def _parse_digest(value: str) -> str | None:
    if match := re.fullmatch(r"(?i)sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", value):
        return (
            match[1].lower()
            if match[1]
            else base64.b32decode(match[2], casefold=True).hex()
        )
    return None


def parse_record(record: bytes) -> dict:
    """Parse a complete WARC record. A revisit has no payload and reports the original payload's size and digest."""
    header_end = re.search(rb"\n\r?\n", record).end()
    fields = parse_fields(record[:header_end])
    payload = record[header_end : -len(_DOUBLE_CRLF)]
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload, *_ = *re.split(rb"\n\r?\n", payload, maxsplit=1), b""
    if fields.get("warc-type") == "revisit":
        size = _parse_int64(parse_fields(http_header).get("content-length"))
        payload = None
        digest = _parse_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _parse_int64(fields.get("page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
    }
