"""Word- and line-level text helpers that use only built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column, bind

# Matches words delimited by ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# All ASCII except digits and lowercase letters. Java regex matches explicit character lists much faster than ranges.
SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not (chr(code).isdigit() or chr(code).islower())
)
NORMALIZED_WORD_PATTERN = f"[^{SEPARATORS}]+"

_MAX_ID = 2**63 - 1


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: ColumnOrName, pattern: str = WHITESPACE_WORD_PATTERN) -> Column:
    """Extract the words matching ``pattern``, in order."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), F.lit(0))


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words."""
    return F.size(split_words(text)).cast("long")


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines. Null or empty text produces one empty line."""
    return F.split(or_empty(text), "\n")


def select_lines(text: ColumnOrName, line_indices: Column) -> Column:
    """Keep only the lines at the given zero-based indices. Null text stays null."""
    selected_lines = bind(
        split_lines(text), lambda lines: F.transform(line_indices, lambda i: lines[i])
    )
    return F.when(as_column(text).isNotNull(), F.array_join(selected_lines, "\n"))


def document_key(*content_cols: str) -> Column:
    """Build a sort key from ``doc_id`` (nulls last), with a content hash as the tiebreaker."""
    id_nulls_last = F.coalesce("doc_id", F.lit(_MAX_ID))
    return F.struct(
        id_nulls_last.alias("id"), F.xxhash64(*content_cols).alias("digest")
    )


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it only once regardless of downstream filters."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, F.explode(F.array(fields)))
    new_cols = {
        field: F.col(struct_col)[field]
        for field in df.schema[struct_col].dataType.names
    }
    return df.withColumns(new_cols).drop(struct_col)


def look_up(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the struct fields returned by ``build_fields`` as columns.

    ``build_fields`` receives the matching lookup row as a struct, or null if there is no match.
    """
    key_col = unique_column_name(df, "wanted")
    match_col = unique_column_name(df, "found")
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct("*").dropFields("key").alias(match_col)
    )
    joined_df = df.withColumn(key_col, key).join(lookup_df, key_col, "left")
    return with_struct_fields(joined_df, build_fields(F.col(match_col))).drop(
        key_col, match_col
    )
