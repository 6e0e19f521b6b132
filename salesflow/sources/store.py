"""Atomic commits across multiple Parquet tables.

Spark writes each table to a new folder under ``<root>/<table>/``. A small manifest in
``<root>/_commits/`` then lists the parts of every table, publishing them in a single step.
Files are never overwritten, so partial writes from a failed job are invisible to readers and
earlier versions stay readable. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.operators.upsert import STAMP_COLUMNS
from salesflow.sources.folders import resolve_output_folder

COMMITS_DIR = "_commits"


class Part(NamedTuple):
    """A data file with its min and max key, or a folder without key statistics."""

    path: str
    low: int | str | None = None
    high: int | str | None = None


class Rewrite(NamedTuple):
    """Rows that replace some parts of a table, and the key used for per-file min/max statistics."""

    rows: DataFrame
    replaced: Sequence[Part]
    key: Column


# Changes are keyed by table name. A DataFrame replaces the table; a callable returns a rewrite, if any.
Change = DataFrame | Callable[[], Rewrite | None]
Changes = Mapping[str, Change]


class Store:
    """A snapshot of the tables in one folder, as of the latest commit or a given ``version``."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = resolve_output_folder(spark, root, "store")
        self._commits = self.root / COMMITS_DIR
        self.version = self._newest_version() if version is None else version
        self._state = {"tables": {}, "notes": {}}
        if self.version:
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(self.version))
            )

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata recorded alongside the tables, such as a load's progress."""
        return self._state["notes"]

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._state["tables"])

    def parts(self, table: str) -> list[Part]:
        """Return the parts of a table, with paths relative to the root."""
        return [
            Part(**part)
            for part in self._state["tables"].get(table, {}).get("parts", [])
        ]

    def read(self, table: str) -> DataFrame:
        """Read a published table without its version stamp columns."""
        return self.read_parts(table, self.parts(table)).drop(*STAMP_COLUMNS)

    def read_parts(self, table: str, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts of a published table, including any version stamp columns."""
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *((self.root / part.path).path for part in parts)
        )

    def publish(self, changes: Changes, **notes: Any) -> Store:
        """Stage the changes and commit them atomically, with ``notes`` as metadata."""
        return self.commit(self.stage(changes), **notes) if changes or notes else self

    def stage(self, changes: Changes) -> dict[str, dict]:
        """Write the changes concurrently. They are invisible to readers until committed."""
        inherit_job_group = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(inherit_job_group(self._write), table, change)
                for table, change in changes.items()
            }
        return {table: future.result() for table, future in futures.items()}

    def commit(self, staged: dict[str, dict], **notes: Any) -> Store:
        """Publish staged tables. This fails if another writer has committed in the meantime."""
        state = {"tables": self._state["tables"] | staged, "notes": self.notes | notes}
        self._commits.add_text(_commit_file_name(self.version + 1), json.dumps(state))
        self.version, self._state = self.version + 1, state
        return self

    def _write(self, table: str, change: Change) -> dict:
        folder = (self.root / table).fresh(f"v{self.version + 1}")
        if isinstance(change, DataFrame):
            change.write.parquet(folder.path)
            return _entry(change, [Part(f"{table}/{folder.name}")])
        if (rewrite := change()) is None:
            return self._state["tables"][table]
        df, replaced_parts, key = rewrite
        df.write.parquet(folder.path)
        by_file = (
            self.spark.read.schema(df.schema)
            .parquet(folder.path)
            .groupBy("_metadata.file_name")
        )
        key_ranges = by_file.agg(F.min(key), F.max(key)).collect()
        new_parts = {
            Part(f"{table}/{folder.name}/{name}", low, high)
            for name, low, high in key_ranges
        }
        return _entry(
            df, sorted(set(self.parts(table)) - set(replaced_parts) | new_parts)
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _entry(df: DataFrame, parts: list[Part]) -> dict:
    return {
        "parts": [part._asdict() for part in parts],
        "schema": df.schema.jsonValue(),
    }


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
