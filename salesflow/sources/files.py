"""Read and write whole files on the executors, with one row per file.

Spark has no writer for raw bytes with custom file names, and its ``binaryFile`` source skips empty
files. This module uses Arrow file systems instead, which support mounted disks, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.session import register_module_by_value
from salesflow.sources.folders import Folder

register_module_by_value(__name__)

_CHUNK_BYTES = 1 << 20
_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN"


def write_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Lazily write each row's ``content`` to its relative ``path`` when the result is evaluated.

    Returns all columns except ``content``, plus the ``size_bytes`` and ``digest`` read back from each
    file. Each write is atomic, and files that already have the same content are skipped.
    """
    stats_cols = {
        "size_bytes": F.lit(None).cast("bigint"),
        "digest": F.lit(None).cast("string"),
    }
    result_df = files_df.drop("content").withColumns(stats_cols)
    return files_df.mapInArrow(partial(_write, folder.create().uri()), result_df.schema)


def shard_name(key_col: str) -> Column:
    """Hash the key to one of 256 subfolder names to avoid storing all files in a single folder."""
    return F.substring(F.md5(F.col(key_col).cast("string")), 1, 2)


def scan_files(folder: Folder) -> DataFrame:
    """Recursively list the relative ``path``, ``size_bytes`` and ``digest`` of every file in the folder.

    A single task lists the top level. Subfolders are then listed and files read in parallel.
    """
    spark, uri = folder.spark, folder.uri()
    num_partitions = spark.sparkContext.defaultParallelism
    return (
        spark.sql("SELECT '.' AS path, true AS is_folder")
        .mapInArrow(partial(_list_entries, uri, False), _ENTRY_SCHEMA)
        .repartition(num_partitions, "path")
        .mapInArrow(partial(_list_entries, uri, True), _ENTRY_SCHEMA)
        .where("NOT is_folder")
        .select("path")
        .repartition(num_partitions, "path")
        .mapInArrow(
            partial(_scan_file_batches, uri),
            "path STRING, size_bytes BIGINT, digest STRING",
        )
    )


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        file_stats = [
            _write_file(fs, _resolve_path(root, path), content.as_py())
            for path, content in zip(batch["path"].to_pylist(), batch["content"])
        ]
        yield _with_size_and_digest(batch.drop_columns("content"), file_stats)


def _list_entries(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder row into its entries, passing file rows through unchanged."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            selector = FileSelector(
                posixpath.normpath(f"{root}/{folder}"), recursive=recursive
            )
            entries = [
                {
                    "path": posixpath.relpath(entry.path, root),
                    "is_folder": not entry.is_file,
                }
                for entry in fs.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _scan_file_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        paths = batch["path"].to_pylist()
        yield _with_size_and_digest(
            batch,
            [_compute_size_and_digest(fs, _resolve_path(root, path)) for path in paths],
        )


def _resolve_path(root: str, path: str) -> str:
    if any(segment in ("", ".", "..") for segment in path.split("/")):
        raise ValueError(f"not a path inside the folder: {path!r}")
    return posixpath.join(root, path)


def _write_file(fs: FileSystem, path: str, content: bytes) -> tuple[int, str]:
    if fs.get_file_info(path).type == FileType.File:
        existing_stats = _compute_size_and_digest(fs, path)
        if existing_stats == (len(content), hashlib.sha256(content).hexdigest()):
            return existing_stats
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
    return _compute_size_and_digest(fs, path)


def _compute_size_and_digest(fs: FileSystem, path: str) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with fs.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            size += len(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()


def _with_size_and_digest(
    batch: pa.RecordBatch, file_stats: list[tuple[int, str]]
) -> pa.RecordBatch:
    sizes = pa.array([size for size, _ in file_stats], pa.int64())
    digests = pa.array([digest for _, digest in file_stats], pa.string())
    return batch.append_column("size_bytes", sizes).append_column("digest", digests)
