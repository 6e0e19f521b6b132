"""Readers for the input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schemas import LOG_ID_COLUMNS, SCHEMAS
from salesflow.session import configure_session
from salesflow.sources.folders import Folder
from salesflow.sources.ledger import ITEMS, ORDERS, SELLERS, STATES, TOKENS, UpsertTable
from salesflow.sources.store import Store

# Tables maintained by load jobs, keyed by the name of the input table that seeds them.
_MANAGED_TABLES = {
    f"stored_{managed.table}": managed
    for managed in (ORDERS, ITEMS, SELLERS, TOKENS, STATES)
}
# This much compressed JSON takes a few minutes to parse.
TASK_BYTES = 64 << 20
# This much takes a few seconds, so cores don't idle for long waiting on a straggler task.
_PARSE_TASK_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If loads have published to ``data_dir``, a ``stored_`` table resolves to the published version, so
    every report can run on load output. Loaded order lines are identified by their key and have no id.
    """
    loaded_table = find_loaded_table(configure_session(spark), data_dir, name)
    if loaded_table:
        return Store(spark, data_dir).read(loaded_table)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def find_loaded_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the name of the published table in ``data_dir`` that supersedes an input table, if any."""
    if (
        name in _MANAGED_TABLES
        and _MANAGED_TABLES[name].table in Store(spark, data_dir).tables
    ):
        return _MANAGED_TABLES[name].table
    return None


def read_seed_table(
    store: Store, data_dir: str, table: UpsertTable
) -> DataFrame | None:
    """Read the input table that seeds the initial load, or return None if the store already has the table."""
    return None if table.table in store.tables else read_current(store, data_dir, table)


def read_current(store: Store, data_dir: str, table: UpsertTable) -> DataFrame:
    """Read the current table from the store, falling back to the input table."""
    if table.table in store.tables:
        return table.read(store)
    return read_table(store.spark, data_dir, f"stored_{table.table}")


def read_deduplicated_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a log, deduplicated by its ID column."""
    return read_table(spark, data_dir, name).dropDuplicates([LOG_ID_COLUMNS[name]])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a payload log, including duplicates, and repartition it evenly with at least one task per core.

    JSON compression ratios are high and vary widely, so file size is a poor estimate of parsing cost.
    Parsing is far more expensive than this shuffle.
    """
    num_tasks = _num_parsing_tasks(spark, data_dir, name)
    return read_table(spark, data_dir, name).repartition(
        num_tasks, "_metadata.file_name", "_metadata.row_index"
    )


def read_deduplicated_for_parsing(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a deduplicated log for parsing, choosing among duplicates by file position to avoid sorting payloads."""
    id_column = LOG_ID_COLUMNS[name]
    log_df = read_table(spark, data_dir, name)
    indexed_df = log_df.withColumn(
        "_place", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    first_pos = indexed_df.groupBy(id_column).agg(F.min("_place").alias("_first"))
    shuffled_df = indexed_df.repartition(
        _num_parsing_tasks(spark, data_dir, name), id_column
    )
    return (
        shuffled_df.join(first_pos.hint("shuffle_hash"), id_column)
        .where("_place <= _first")
        .select(log_df.columns)
    )


def _num_parsing_tasks(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a task count that is a multiple of the core count, so no cores idle during the last wave."""
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * (1 + size_bytes // (num_cores * _PARSE_TASK_BYTES))
