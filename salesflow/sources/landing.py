"""Land fetched responses as JSON Lines files or append them to a Parquet log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.functions.columns import bind
from salesflow.functions.oversized import shielded, restore_string
from salesflow.functions.payload import parse_strict
from salesflow.functions.text import is_blank
from salesflow.schemas import LOG_ID_COLUMNS, SCHEMAS
from salesflow.session import configure_session
from salesflow.sources.folders import Folder
from salesflow.sources.tables import read_table, table_path

# Spark's default format truncates timestamps to milliseconds.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land_json(log_df: DataFrame, folder: str) -> None:
    """Write a log to a new folder, one JSON object per row."""
    log_df.write.option("timestampNTZFormat", MICROSECOND_TIMESTAMP_FORMAT).json(folder)


def read_landed_json(spark: SparkSession, folder: str, log_name: str) -> DataFrame:
    """Read a log's landed rows, including oversized ones. A malformed line fails the job instead of being dropped."""
    schema = StructType.fromDDL(SCHEMAS[log_name]).simpleString()
    oversized_row = bind(
        parse_strict(shielded("value"), schema),
        lambda row: row.withField("body", restore_string(row["body"])),
    )
    parsed_row = F.coalesce(
        parse_strict("value", schema),
        oversized_row,
        F.raise_error(f"a line of {log_name} is damaged"),
    )
    return (
        configure_session(spark)
        .read.text(folder)
        .where(~is_blank("value"))
        .select(F.inline(F.array(parsed_row)))
    )


def append_to_log(responses_df: DataFrame, folder: Folder, log_name: str) -> DataFrame:
    """Append responses to a log with IDs above its current maximum, and read back the new rows."""
    id_col, max_id = LOG_ID_COLUMNS[log_name], 0
    if folder.has(f"{log_name}.parquet"):
        max_id = (
            read_table(folder.spark, folder.path, log_name)
            .select(F.max(id_col))
            .first()[0]
            or 0
        )
    with_ids_df = responses_df.withColumn(
        id_col, max_id + 1 + F.monotonically_increasing_id()
    )
    new_rows_df = with_ids_df.select(*StructType.fromDDL(SCHEMAS[log_name]).names)
    new_rows_df.write.mode("append").parquet(table_path(folder.path, log_name))
    return read_table(folder.spark, folder.path, log_name).where(F.col(id_col) > max_id)
