"""Read and write CSV that round-trips losslessly, using UTF-8, a header row and RFC 4180 quoting.

Null is written as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow.sources.folders import Folder
from salesflow.sources.landing import MICROSECOND_TIMESTAMP_FORMAT

# Spark can't split multiline CSV files, so keep each file small.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write a DataFrame of any size to a new folder as CSV, in parallel."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder.path)


def export_csv(df: DataFrame, folder: Folder, name: str) -> None:
    """Export a DataFrame to the named subfolder, replacing any previous export once the write completes."""
    with folder.temporary("_export") as staging_folder:
        write_csv(df, staging_folder)
        folder.supersede(name, staging_folder.name)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this module. A malformed row fails the job instead of being read as nulls."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        # Spark maps an empty field to this sentinel and the sentinel to null, so "" stays an empty string.
        nullValue=uuid.uuid4().hex,
        # The default is NUL, which would be dropped when it precedes a quote.
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(path)


def write_page_csv(page_df: DataFrame, folder: Folder, name: str) -> None:
    """Write a page to a single CSV file, sorted by ``row_no`` and excluding that column."""
    with folder.temporary("_export") as staging_folder:
        write_csv(
            page_df.coalesce(1).sortWithinPartitions("row_no").drop("row_no"),
            staging_folder,
        )
        (part_file,) = (
            entry for entry in staging_folder.names() if entry.startswith("part-")
        )
        folder.supersede(name, f"{staging_folder.name}/{part_file}")
