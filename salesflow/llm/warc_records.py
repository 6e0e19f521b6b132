"""Encode and decode individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping

from salesflow.llm.zip_members import GZIP

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 4


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the format web archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member to allow random access. Null headers are omitted."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, GZIP
    )


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a plain or gzipped record into its headers (with lowercase names) and payload.

    For an HTTP message, the payload is the raw body. Raises ``ValueError`` if the record is corrupt.
    """
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP)
        except zlib.error as error:
            raise ValueError(f"damaged gzip member: {error}") from error
    header_bytes, _, rest = data.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise ValueError("not a whole WARC record")
    block = rest[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block
