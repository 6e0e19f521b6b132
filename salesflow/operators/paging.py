"""Deterministic pagination of a sorted table. The sort keys must uniquely identify each row."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from salesflow.functions.columns import quoted
from salesflow.functions.times import time_literal
from salesflow.sources.folders import Materializer, materialize, scratch

MAX_PAGE_SIZE = 5000
# Maximum number of tasks that merge the per-partition top rows before the final single-task merge.
MERGE_TASKS = 64

# These types round-trip through Python losslessly and support predicate pushdown.
_BOUNDED_TYPES = (IntegralType, DecimalType, StringType, DateType, TimestampNTZType)
# ``monotonically_increasing_id`` stores the partition ID above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    @classmethod
    def parse(cls, sort_spec: str) -> list[SortKey]:
        """Parse comma-separated column names. A leading minus means descending, as in ``-day,id``."""
        names = [name.strip() for name in sort_spec.split(",")]
        return [cls(name.removeprefix("-"), name.startswith("-")) for name in names]

    @property
    def order(self) -> Column:
        """The sort expression for ``orderBy``."""
        column = F.col(quoted(self.column))
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()

    def equals(self, value: Any) -> Column:
        """Return a null-safe equality predicate for ``value``."""
        return F.equal_null(quoted(self.column), _to_literal(value))

    def follows(self, value: Any) -> Column:
        """Return a predicate matching rows that sort strictly after ``value``."""
        column = F.col(quoted(self.column))
        if value is None:
            return column.isNotNull() if self.nulls_first else F.lit(False)
        is_after = (
            column < _to_literal(value)
            if self.descending
            else column > _to_literal(value)
        )
        return is_after if self.nulls_first else is_after | column.isNull()


def page_offset(page: int, page_size: int) -> int:
    """Return the row offset of a 1-based page number."""
    _validate_page_size(page_size)
    if page < 1:
        raise ValueError(f"pages count from 1, not from {page}")
    return (page - 1) * page_size


def get_numbered_pages(
    df: DataFrame, sort_keys: Sequence[SortKey], pages: Sequence[int], page_size: int
) -> DataFrame:
    """Materialize and return the requested pages, with the global row number as ``row_no``.

    Only the key columns are sorted and numbered, regardless of page depth. Full rows are then
    fetched by key, with the scan restricted to the matching key ranges where possible.
    """
    offsets = [page_offset(page, page_size) for page in pages]
    page_filter = reduce(
        or_,
        (F.col("row_no").between(offset + 1, offset + page_size) for offset in offsets),
    )
    key_columns = [quoted(key.column) for key in sort_keys]
    with scratch(df.sparkSession) as materializer:
        page_keys = with_row_numbers(
            df.select(*key_columns), sort_keys, materializer
        ).where(page_filter)
        # Safe to collect: the row count is bounded by the requested pages.
        collected_keys = page_keys.toArrow()
    if isinstance(df.schema[sort_keys[0].column].dataType, _BOUNDED_TYPES):
        values_by_page = defaultdict(list)
        for row_no, value in zip(
            collected_keys["row_no"].to_pylist(),
            collected_keys[sort_keys[0].column].to_pylist(),
        ):
            values_by_page[(row_no - 1) // page_size].append(value)
        df = df.where(
            reduce(
                or_,
                (
                    _build_range_filter(key_columns[0], values)
                    for values in values_by_page.values()
                ),
                F.lit(False),
            )
        )
    row_numbers = df.sparkSession.createDataFrame(
        collected_keys, page_keys.schema
    ).select("row_no", F.struct(*key_columns).alias("_key"))
    page_rows = F.broadcast(row_numbers).join(
        df.withColumn("_key", F.struct(*key_columns)), "_key"
    )
    return materialize(page_rows.drop("_key").dropDuplicates(["row_no"]))


def seek_page(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    cursor: Sequence[Any] | None,
    limit: int,
) -> DataFrame:
    """Return the page after a keyset cursor, numbered from 1. The cursor filter is pushed down."""
    _validate_page_size(limit)
    if cursor is not None:
        cursor_filter = F.lit(False)
        for key, value in reversed(list(zip(sort_keys, cursor, strict=True))):
            cursor_filter = key.follows(value) | (key.equals(value) & cursor_filter)
        df = df.where(cursor_filter)
    return _get_top_rows(df, sort_keys, limit)


def with_row_numbers(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Prepend ``row_no``, the 1-based row number in the global sort order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary
    row per partition is shuffled to a single task. The partitions are materialized before reuse
    because Spark samples the range boundaries, which could change on recomputation.
    """
    sort_exprs = [key.order for key in sort_keys]
    partitioned = materializer(
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_serial", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_serial", _ROW_BITS))
    preceding_count = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_range", (preceding_count - F.col("_first") + 1).alias("_shift"))
    )
    row_no = (F.col("_serial") + F.col("_shift")).alias("row_no")
    return partitioned.join(F.broadcast(partition_offsets), "_range").select(
        row_no, *map(quoted, df.columns)
    )


def _get_top_rows(df: DataFrame, sort_keys: Sequence[SortKey], limit: int) -> DataFrame:
    sort_exprs = [key.order for key in sort_keys]
    row_no = F.row_number().over(Window.orderBy(*sort_exprs)).cast("bigint")
    num_partitions = min(MERGE_TASKS, df.sparkSession.sparkContext.defaultParallelism)
    top_rows = (
        df.sortWithinPartitions(*sort_exprs)
        .withColumn("_serial", F.monotonically_increasing_id())
        .where(F.col("_serial") % (1 << _ROW_BITS) < limit)
        .repartition(num_partitions, "_serial")
        .orderBy(*sort_exprs)
        .limit(limit)
    )
    return top_rows.select(row_no.alias("row_no"), *map(quoted, df.columns))


def _build_range_filter(column_name: str, values: list[Any]) -> Column:
    """Build a filter on the min/max range of ``values``, also matching nulls if any value is null."""
    non_null_values = [value for value in values if value is not None]
    column = F.col(column_name)
    in_range = (
        column.between(
            _to_literal(min(non_null_values)), _to_literal(max(non_null_values))
        )
        if non_null_values
        else F.lit(False)
    )
    return (
        in_range | column.isNull() if len(non_null_values) < len(values) else in_range
    )


def _validate_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page has 1 to {MAX_PAGE_SIZE} rows, not {size}")


def _to_literal(value: Any) -> Column:
    return time_literal(value) if isinstance(value, datetime) else F.lit(value)
