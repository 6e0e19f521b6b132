"""Folder operations on any file system Spark can access, and scratch space in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import configured, get_shared_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark expects."""
        return self._files.makeQualified(self._entry()).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._entry()).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.has("."):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._entry())
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._entry()).getLength()

    def create(self) -> Folder:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._entry())
        return self

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} exists already")

    def supersede(self, name: str, staged_name: str) -> None:
        """Rename a fully written staged entry to ``name``, archiving any existing entry under ``_earlier``."""
        if self.has(name):
            self.rename(
                name, f"_earlier/{(self / '_earlier').create().fresh(name).name}"
            )
        self.rename(staged_name, name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted on exit."""
        folder = self.fresh(prefix)
        try:
            yield folder
        finally:
            self._files.delete(folder._entry(), True)

    @cached_property
    def _files(self):
        return self._entry().getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str = "."):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, prefix: str
) -> Folder:
    """Return the folder at ``out_dir``, defaulting to a unique subfolder of the cluster's shared folder."""
    return (
        Folder(spark, out_dir)
        if out_dir
        else Folder(spark, get_shared_folder(spark)).fresh(prefix)
    )


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under ``folder`` (the shared folder by default) and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = rows.sparkSession
    path = (folder or Folder(spark, get_shared_folder(spark))).fresh("step").path
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose output is deleted on exit."""
    with Folder(spark, get_shared_folder(spark)).temporary("scratch") as folder:
        yield lambda rows: materialize(rows, folder)
