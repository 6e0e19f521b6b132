"""Spark session setup and the configuration that the jobs depend on."""

from __future__ import annotations

import sys
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Read a field with a type mismatch as null and still parse the rest of the object.
    "spark.sql.json.enablePartialResults": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may contain an entire file or document, so limit the byte size of Arrow batches sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# These don't affect results, so they only apply to sessions created by this library.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds, and every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A log row contains an entire page or file, so the default of 4096 rows uses too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Disable the Spark UI because the jobs handle tokens. The event log has the same metrics.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the library's startup settings."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings. The table readers call this, so jobs can run in any session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


_overrides_lock = threading.Lock()
# Maps each overridden (session, setting) to its original value, followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts may overlap, for example across threads."""
    with _overrides_lock:
        for name, value in settings.items():
            _overrides.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                value
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name, value in settings.items():
                original, *active_overrides = _overrides.pop((spark, name))
                active_overrides.remove(value)
                if active_overrides:
                    _overrides[spark, name] = [original, *active_overrides]
                if (restored := [original, *active_overrides][-1]) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, restored)


@contextmanager
def alongside(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run ``work`` in a background thread in the same Spark job group, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
        future.result()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesflow-"))
    return sc.getCheckpointDir()
