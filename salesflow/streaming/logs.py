"""Streaming file sources for the input logs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from salesflow.schemas import LOG_ID_COLUMNS, SCHEMAS
from salesflow.session import configure_session
from salesflow.sources.folders import Folder
from salesflow.sources.tables import (
    TASK_BYTES,
    read_for_parsing,
    read_table,
    table_path,
)

NUM_DELIVERIES = 3

LogTransform = Callable[[DataFrame], DataFrame]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, regardless of event time or file modification time.

    Each micro-batch reads up to ``max_batch_bytes``, which defaults to enough data for one task per core.
    """
    options = {
        "maxBytesPerTrigger": max_batch_bytes
        or TASK_BYTES * spark.sparkContext.defaultParallelism,
        # By default Spark skips files over a week older than the latest one, which can happen after a restore.
        "maxFileAge": "10000000d",
        "recursiveFileLookup": True,
    }
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .options(**options)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class LogReplayer:
    """Replays a static log into a folder in deliveries, split by ID hash rather than time to avoid a sort."""

    def __init__(self, folder: Folder, log_df: DataFrame, id_column: str):
        self._folder = folder
        self._schema = log_df.schema
        self._waiting = folder.fresh("waiting")
        deliveries_df = log_df.withColumn(
            "delivery", F.pmod(F.hash(id_column), NUM_DELIVERIES)
        )
        deliveries_df.write.partitionBy("delivery").parquet(self._waiting.path)

    def deliver(self, delivery_index: int) -> DataFrame:
        """Move one delivery into the landing folder and return a stream over that folder."""
        landing_folder = (self._folder / "arrived").create()
        partition_path = f"{self._waiting.name}/delivery={delivery_index}"
        if self._folder.has(partition_path):
            self._folder.rename(
                partition_path, f"arrived/{landing_folder.fresh('delivery').name}"
            )
        return read_file_stream(landing_folder.spark, landing_folder.path, self._schema)


def iter_log_streams(
    replay_folder: Folder,
    data_dir: str,
    log_names: Sequence[str],
    in_place: bool,
    transform: LogTransform | None = None,
) -> Iterator[list[DataFrame]]:
    """Yield the named logs as streams, once per run of the streaming query.

    Use ``in_place`` for log folders that keep receiving files: they are read directly in a single run.
    Otherwise the logs are replayed under ``replay_folder``, and the query restarts between deliveries.
    ``transform`` reduces each log before any of it is written.
    """
    spark = replay_folder.spark
    if in_place:
        streams = [
            read_file_stream(spark, table_path(data_dir, name), SCHEMAS[name])
            for name in log_names
        ]
        yield list(map(transform, streams)) if transform else streams
        return

    def read_static_log(name: str) -> DataFrame:
        if transform:
            return transform(read_table(spark, data_dir, name))
        return read_for_parsing(spark, data_dir, name)

    replayers = [
        LogReplayer(replay_folder / name, read_static_log(name), LOG_ID_COLUMNS[name])
        for name in log_names
    ]
    for delivery_index in range(NUM_DELIVERIES):
        yield [replayer.deliver(delivery_index) for replayer in replayers]


def stream_logs(
    replay_folder: Folder,
    data_dir: str,
    log_names: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    in_place: bool,
    transform: LogTransform | None = None,
) -> None:
    """Run a writer on each set of streams from ``iter_log_streams`` until the logs are fully processed."""
    for streams in iter_log_streams(
        replay_folder, data_dir, log_names, in_place, transform
    ):
        run_available_now(build_writer(*streams))
