"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

``read_index`` builds a DataFrame of byte ranges from each package's ZIP directory and indexes. Filter
it as needed; ``read_records`` then fetches only those ranges, distributing the reads across all tasks
regardless of individual package size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesflow.llm.warc_records import decode_record, payload_digest
from salesflow.llm.zip_members import (
    GZIP,
    STORED,
    data_offset,
    inflate,
    read_directory,
    stream_member,
)
from salesflow.operators.groups import with_group_values
from salesflow.sources.folders import materialize

_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(["path", "url", "timestamp", "mime", "digest"], pa.string())
    | dict.fromkeys(["offset", "length"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["path", "url", "record_id", "record_type", "refers_to", "error"], pa.string()
    )
    | {"offset": pa.int64(), "headers": pa.map_(pa.string(), pa.string())}
    | {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Records that start in the same block of this size are coalesced into a single range read.
_READ_RANGE_BYTES = 1 << 20


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record in the packages whose URIs are in the ``path`` column.

    Each row has ``url``, ``timestamp``, ``mime``, ``digest``, and the record's ``offset`` and ``length``
    within the package file. Paths are deduplicated and null paths are ignored. The job fails if a
    package is corrupt, has no index or applies ZIP compression to its WARC members.
    """
    paths_df = packages_df.select("path").dropna().distinct()
    num_partitions = int(
        packages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return paths_df.repartition(num_partitions, "path").mapInArrow(
        _read_indexes, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC record for each index row, including its ``headers`` and ``payload``.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, so for a revisit they
    describe an empty payload until resolved with ``resolve_revisits``. A corrupt record has only its
    ``path``, ``offset``, ``url`` and an ``error``, and does not affect other records.
    """
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select(
            "path",
            "url",
            "offset",
            "length",
            F.floor(F.col("offset") / _READ_RANGE_BYTES).alias("stretch"),
        )
        .repartition(num_partitions, "path", "stretch")
        .sortWithinPartitions("path", "offset")
        .mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns from the record that each revisit references.

    Non-revisit records use their own values. The struct is null if the referenced record is not in the input.
    """
    is_revisit = F.col("record_type") == "revisit"
    original_id = F.when(is_revisit, F.col("refers_to")).otherwise(F.col("record_id"))
    original = F.max(F.when(~is_revisit, F.struct(*columns)))
    records_df = materialize(
        records_df.drop("original").withColumn("original_id", original_id)
    )
    return with_group_values(
        records_df, ["original_id"], "record_id", original=original
    )


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open(path) as file:
                try:
                    for entries in batched(_iter_index_entries(file), 10_000):
                        yield pa.RecordBatch.from_pylist(
                            [entry | {"path": path} for entry in entries], _INDEX_SCHEMA
                        )
                except ValueError as error:
                    raise ValueError(f"{path}: {error}") from error


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    member_offsets = {
        name.removeprefix("archive/"): data_offset(file, member)
        for name, member in members.items()
        if name.startswith("archive/") and member.method == STORED
    }
    index_names = [
        name
        for name in members
        if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
    ]
    if not index_names:
        raise ValueError("the package has no index")
    for name in index_names:
        chunks = stream_member(file, members[name])
        for line in _iter_lines(
            inflate(chunks, GZIP) if name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!"):
                _, timestamp, fields = line.decode().split(" ", 2)
                entry = json.loads(fields)
                if entry["filename"] not in member_offsets:
                    raise ValueError(
                        f"{entry['filename']} is no stored member, so it has no byte ranges"
                    )
                offset = member_offsets[entry["filename"]] + int(entry["offset"])
                yield entry | {
                    "timestamp": timestamp,
                    "offset": offset,
                    "length": int(entry["length"]),
                }


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for path, package_entries in groupby(entries, itemgetter("path")):
        with _open(path) as file:
            for _, range_entries in groupby(package_entries, itemgetter("stretch")):
                range_entries = list(range_entries)
                start, end = range_entries[0]["offset"], max(
                    entry["offset"] + entry["length"] for entry in range_entries
                )
                data = memoryview(file.read_at(end - start, start))
                rows = [
                    entry
                    | _fields(bytes(data[entry["offset"] - start :][: entry["length"]]))
                    for entry in range_entries
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _fields(record: bytes) -> dict:
    try:
        headers, payload = decode_record(record)
    except ValueError as error:
        return {"error": str(error)}
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }
