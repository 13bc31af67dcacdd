"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_COMPRESSION_LEVEL = 3
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _LINE_END.join(lines).encode() + _BLANK_LINE


def build_http_headers(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML page."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _encode_headers("HTTP/1.1 200 OK", fields)


def http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode and gzip a WARC record, omitting fields whose value is None."""
    record = (
        _encode_headers(VERSION, {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the content block. Raise if malformed."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split(
        _LINE_END
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("The bytes are not one whole WARC record")
    return fields, body[:length]


def gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one member at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            buffer = buffer or stream.read(_READ_BYTES)
            if not buffer:
                raise ValueError(f"The record at offset {offset} is cut short")
            content += decompressor.decompress(buffer)
            if len(content) > max_bytes:
                raise ValueError(
                    f"The gzip member at offset {offset} holds more than {max_bytes} bytes"
                )
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, bytes(content)
        offset += length
