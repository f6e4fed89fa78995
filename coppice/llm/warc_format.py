"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CAPTURE_TYPES = ("response", "revisit", "resource")

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def compress_record(headers: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that a reader can seek to it."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(b"".join([header_bytes, block, b"\r\n\r\n"]), level, wbits=31)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            value = line
        else:
            name, _, value = line.partition(":")
            name = name.lower()
        headers[name] = (
            f"{headers[name]} {value.strip()}" if name in headers else value.strip()
        )
    return headers


def read_stream(
    stream: BinaryIO, source_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block. Raise ``ValueError`` on malformed or truncated input.

    Header names are lowercased, and folded or repeated values are joined by a space.
    """
    while line := stream.readline():
        if line.isspace():
            continue
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise ValueError(
                f"'{source_name}' holds something other than whole WARC records."
            )
        yield headers, block


def split_block(headers: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (None for non-HTTP content) and raw payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, *body = _END_OF_HEAD.split(block, 1)
    return head.decode("latin-1"), b"".join(body)
