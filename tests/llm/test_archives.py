import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from salesflow.llm.archive_reader import read_index, read_records
from salesflow.llm.archive_writer import write_archives
from salesflow.llm.reports import archive_round_trip, read_corpus_table
from salesflow.llm.zip_members import data_offset, read_directory, stream_member
from salesflow.sources.folders import Folder
from tests.llm.corpus import to_multiset, add_conflicting_columns

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"
# Synthetic pages, including URLs and bodies that try to inject WARC headers and record boundaries.
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (
        -3,
        "http://é.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n😀\x00PK\x05\x06",
    ),
    (-4, "http://a.example/", "long " * 500_000),
    (-5, "twice", "same"),
    (-5, "twice", "same"),
    (None, "no id", "same"),
    *((10_000 + i, "http://hot.example/", "same") for i in range(200)),
]


def expected(pages):
    min_id_by_html = {}
    for page_id, _, html in sorted(
        page[:1] + (0, page[2] or "") for page in pages if page[0] is not None
    ):
        min_id_by_html.setdefault(html, page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = (
            None
            if page_id in (None, min_id_by_html[html or ""])
            else min_id_by_html[html or ""]
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id, None


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, sample_dir, tmp_path
):
    pages = [
        *map(tuple, read_corpus_table(spark, sample_dir, "pages").collect()),
        *EDGE_CASE_PAGES,
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "payload", "original"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = archive_round_trip(spark, str(tmp_path), str(tmp_path / "out put"))
    assert to_multiset(result_df, "*") == Counter(expected(pages))


def test_round_trip_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archive_round_trip(spark, str(tmp_path)).count() == 0


def test_packages_respect_record_limit_and_open_with_standard_tools(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, f"http://a.example/{n}", f"page {n}") for n in range(25)], PAGE_SCHEMA
    )
    packages_df = write_archives(
        pages_df.coalesce(1),
        Folder(spark, tmp_path),
        datetime(2025, 1, 2, tzinfo=UTC),
        0,
        10,
    )
    assert to_multiset(packages_df, "n_records") == {(10,): 2, (5,): 1}
    for path, n_records in packages_df.collect():
        with zipfile.ZipFile(Path.from_uri(path)) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == n_records
            )
    filtered_index_df = read_index(packages_df).where(
        "url LIKE '%/17' AND timestamp = '20250102000000'"
    )
    assert to_multiset(read_records(filtered_index_df), "payload") == {(b"page 17",): 1}


def write_external_archive(path, compression=zipfile.ZIP_STORED):
    """Write a package with a plain WARC (one valid record, one truncated) and an index of two gzip members."""
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    entries = [("sound", 0, len(record)), ("cut", len(record), 50)]
    index_lines = [
        f"key 2025 {json.dumps({'url': url, 'filename': 'a.warc', 'offset': str(offset), 'length': length})}\n"
        for url, offset, length in entries
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(line.encode()) for line in index_lines),
        )
        package.writestr("archive/a.warc", record + record[:50], compression)
    return [(path.as_uri(),), (path.as_uri(),), (None,)]


def test_truncated_record_does_not_affect_other_records(spark, tmp_path):
    packages_df = spark.createDataFrame(
        write_external_archive(tmp_path / "a.wacz"), "path STRING"
    )
    assert to_multiset(
        read_records(read_index(packages_df)), "url", "record_type", "payload", "error"
    ) == {
        ("sound", "resource", b"hello", None): 1,
        ("cut", None, None, "not a whole WARC record"): 1,
    }


def test_rejects_compressed_archive_member(spark, tmp_path):
    packages_df = spark.createDataFrame(
        write_external_archive(tmp_path / "a.wacz", zipfile.ZIP_DEFLATED), "path STRING"
    )
    with pytest.raises(Exception, match="no stored member"):
        read_index(packages_df).collect()


@pytest.mark.parametrize("zip64_from", [10, 2**31])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"first": b"a" * 700_000, "zweite ü": b"b" * 40, "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"not the end record" * 2
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "ü" in name else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 10)
    file = pa.BufferReader(buffer.getvalue())
    members = read_directory(file)
    assert {
        name: b"".join(stream_member(file, member)) for name, member in members.items()
    } == contents
    assert file.read_at(3, data_offset(file, members["first"])) == b"aaa"
    for corrupt_zip in (
        b"",
        b"PK\x05\x06",
        buffer.getvalue()[:-1],
        buffer.getvalue()[5:],
    ):
        with pytest.raises(ValueError):
            read_directory(pa.BufferReader(corrupt_zip))
