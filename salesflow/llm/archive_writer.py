"""Write pages as WACZ-style web archives: ZIP packages containing a stored WARC file and its CDXJ index."""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.columns import or_empty
from salesflow.llm.warc_records import encode_record, payload_digest
from salesflow.operators.groups import with_group_values
from salesflow.session import configure_session
from salesflow.sources.folders import Folder, scratch

MANIFEST = "manifest.parquet"

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages_df: DataFrame,
    folder: Folder,
    captured_at: datetime,
    revisit_from_bytes: int = 0,
    records_per_package: int = 50_000,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the package manifest.

    Identical payloads of at least ``revisit_from_bytes`` bytes are deduplicated: the lowest ID is written as
    a response and the rest as revisits. Rows that share the lowest ID or have a null ID are also responses.
    Null ``html`` becomes an empty payload and null ``url`` becomes ``about:blank``; other columns are ignored.

    The manifest lists each package's ``path`` and ``n_records``, and is saved in the folder as ``MANIFEST``.
    Each task attempt writes its own files, and the manifest lists only those from successful attempts.
    """
    spark = configure_session(pages_df.sparkSession)
    pages_df = pages_df.select(
        "page_id", "url", or_empty("html").cast("binary").alias("payload")
    )
    pages_df = pages_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with scratch(spark) as checkpoint:
        candidates_df = pages_df.where(F.length("payload") >= revisit_from_bytes)
        hashes_df = checkpoint(candidates_df.select("content", "page_id").distinct())
        hashes_df = with_group_values(
            hashes_df, ["content"], "page_id", original=F.min("page_id")
        )
        revisits_df = checkpoint(hashes_df.where("original < page_id"))
        write_partition = partial(
            _write_packages,
            folder.create().uri(),
            captured_at.astimezone(UTC),
            records_per_package,
        )
        records_df = pages_df.join(revisits_df, ["page_id", "content"], "left")
        manifest_df = records_df.mapInArrow(
            write_partition, "path STRING, n_records LONG"
        )
        manifest_df.write.parquet((folder / MANIFEST).path)
    return spark.read.schema(manifest_df.schema).parquet((folder / MANIFEST).path)


def _write_packages(
    uri: str, captured_at: datetime, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
            n_records = _write_package(
                stream, chain([first_page], islice(pages, limit - 1)), captured_at
            )
        yield pa.record_batch({"path": [f"{uri}/{name}"], "n_records": [n_records]})


def _write_package(
    stream: pa.NativeFile, pages: Iterator[dict], captured_at: datetime
) -> int:
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                record, entry = _build_record(page, warc_date)
                member.write(record)
                checksum.update(record)
                entry |= {
                    "filename": _WARC_MEMBER.rpartition("/")[2],
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                offset += len(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
        members = (_WARC_MEMBER, checksum, offset), (
            _INDEX_MEMBER,
            hashlib.sha256(index),
            len(index),
        )
        resources = [
            {
                "name": path.rpartition("/")[2],
                "path": path,
                "hash": f"sha256:{member_hash.hexdigest()}",
                "bytes": size,
            }
            for path, member_hash, size in members
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _build_record(page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Build the WARC record and CDXJ index entry for a page."""
    payload = page["payload"]
    is_revisit = page["original"] is not None
    url = quote(page["url"] or "about:blank", string.punctuation)
    digest = f"sha1:{payload_digest(payload)}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["content"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    record = encode_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )
    mime = "warc/revisit" if is_revisit else "text/html"
    return record, {"url": url, "mime": mime, "status": 200, "digest": digest}


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content_hash.hex()}').urn}>"


def _surt_key(url: str) -> str:
    """Build a SURT key by reversing the host labels, so URLs from the same site sort together in the index."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
