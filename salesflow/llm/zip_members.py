"""Locate ZIP members using range reads. Follows PKWARE's APPNOTE and supports ZIP64."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS

# (signature, struct format) for each ZIP record type. Only the fields we need are unpacked.
_END_OF_DIRECTORY = b"PK\x05\x06", "<4s8xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_END = b"PK\x06\x06", "<4s36xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"

_ZIP64_FIELD, _IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_END_BYTES = 22
_LOCATOR_BYTES = 20
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 256 << 10


class Member(NamedTuple):
    """A ZIP member's compression method, local header offset and compressed size in bytes."""

    method: int
    header_offset: int
    length: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Return the central directory's members by name. Raises ``ValueError`` if the file is corrupt."""
    directory = file.read_at(*_find_directory(file))
    members, pos = {}, 0
    while pos < len(directory):
        flags, method, compressed_size, uncompressed_size, *sizes, offset = _unpack(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_pos = pos + struct.calcsize(_DIRECTORY_ENTRY[1])
        extra_pos = name_pos + sizes[0]
        pos = name_pos + sum(sizes)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(directory[extra_pos : extra_pos + sizes[1]])
        _, compressed_size, offset = (
            zip64_values.pop(0) if value == _IN_ZIP64_FIELD and zip64_values else value
            for value in (uncompressed_size, compressed_size, offset)
        )
        members[name] = Member(method, offset, compressed_size)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header and directory entry may differ in length."""
    size = struct.calcsize(_LOCAL_HEADER[1])
    return (
        member.header_offset
        + size
        + sum(_unpack(_LOCAL_HEADER, file.read_at(size, member.header_offset)))
    )


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's decompressed content in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"compression method {member.method} is not supported")
    start = data_offset(file, member)
    end = start + member.length
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _CHUNK_BYTES)
    )
    return inflate(chunks, RAW_DEFLATE) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's length and offset."""
    start = max(0, file.size() - _MAX_COMMENT_BYTES - _END_BYTES - _LOCATOR_BYTES)
    tail = file.read_at(file.size() - start, start)
    pos = len(tail) - _END_BYTES + 1
    # The archive comment may also contain the signature. The real record's comment ends exactly at EOF.
    while pos > 0 and (pos := tail.rfind(_END_OF_DIRECTORY[0], 0, pos + 3)) >= 0:
        length, offset, comment_bytes = _unpack(_END_OF_DIRECTORY, tail, pos)
        if pos + _END_BYTES + comment_bytes != len(tail):
            continue
        if pos >= _LOCATOR_BYTES and tail.startswith(
            _ZIP64_LOCATOR[0], pos - _LOCATOR_BYTES
        ):
            (end_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - _LOCATOR_BYTES)
            return _unpack(
                _ZIP64_END, file.read_at(struct.calcsize(_ZIP64_END[1]), end_offset)
            )
        return length, offset
    raise ValueError("not a ZIP file: it has no central directory")


def _parse_zip64_extra(extra: bytes) -> list[int]:
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            return list(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    return []


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, fmt = record_spec
    if not data.startswith(signature, pos) or pos + struct.calcsize(fmt) > len(data):
        raise ValueError(f"damaged ZIP file: a record {signature!r} is missing")
    return struct.unpack_from(fmt, data, pos)[1:]
