"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import re
from collections.abc import Iterator
from typing import BinaryIO

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_READ_BYTES = 16 * 1024**2


class WarcFormatError(ValueError):
    """Raised when a WARC record or HTTP response is malformed."""


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a single WARC record."""
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in (headers | {"Content-Length": len(block)}).items()
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a stream, with header names lowercased."""
    for line in filter(bytes.strip, iter(stream.readline, b"")):
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise WarcFormatError("no record begins here")
        # Read in bounded chunks so that a corrupt Content-Length cannot trigger a huge allocation.
        chunks = []
        remaining_bytes = int(headers["content-length"])
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _READ_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise WarcFormatError("the record is cut off")
        yield headers, b"".join(chunks)


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response, using chunked transfer encoding if the payload exceeds ``chunk_bytes``."""
    if len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (_HTTP_HEAD, len(payload), payload)
    chunks = [
        *(
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    chunked_body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b" % (_HTTP_HEAD, chunked_body)


def parse_response(message: bytes) -> bytes:
    """Extract the payload of an HTTP response, stripping chunked framing, chunk extensions and trailers."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        raise WarcFormatError("the headers do not end")
    if not _CHUNKED.search(message, 0, header_end.end()):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(message, position):
        chunk_end = min(size_line.end() + int(size_line[1], 16), len(message) + 1)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(message, chunk_end)):
            break
        chunks.append(message[size_line.end() : chunk_end])
        position = line_end.end()
    raise WarcFormatError("the chunks are broken")
