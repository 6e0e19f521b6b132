"""Flatten nested values into columns and rows without evaluating them twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE_BLOCK_SIZE = 10_000


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once.

    Predicate pushdown inlines a projected expression into every filter that references it. Generator
    output is not inlined, so these columns are produced by a single-row generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(struct_col)))


def explode_list(
    rows: DataFrame,
    array: Column,
    pos_col: str,
    element_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its zero-based position.

    With ``keep_empty``, a null or empty array yields one row with a null position. This always uses
    an outer explode, because for an inner one Spark infers a filter that re-evaluates the array.
    """
    exploded = rows.select("*", F.posexplode_outer(array).alias(pos_col, element_col))
    return exploded if keep_empty else exploded.where(F.isnotnull(pos_col))


def explode_range(rows: DataFrame, index_col: str, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 0 in ``index_col``.

    Long ranges are split into blocks and repartitioned first, so none has to fit in one array or task.
    """
    block_starts = F.sequence(F.lit(0), "_last", F.lit(_RANGE_BLOCK_SIZE))
    block_end = F.least(F.try_add("_start", F.lit(_RANGE_BLOCK_SIZE - 1)), "_last")
    return (
        rows.where(count > 0)
        .withColumn("_last", count.cast("bigint") - 1)
        .withColumn("_start", F.explode(block_starts))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn(index_col, F.explode(F.sequence("_start", block_end)))
        .drop("_start", "_last")
    )
