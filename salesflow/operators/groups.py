"""Skew-tolerant group operations that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName

NUM_SALTS = 1024


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key_col: str) -> DataFrame:
    """Semi-join a large table to a materialized batch on ``key_col``.

    Ids increase over time and batches contain recent ones, so a range filter lets the scan skip old data.
    """
    min_key, max_key = batch.select(F.min(key_col), F.max(key_col)).first()
    in_range = table.where(F.col(key_col).between(min_key, max_key))
    return in_range.join(batch.select(key_col).distinct(), key_col, "semi")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``aggregates`` over all the key's rows."""
    other_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    grouped = rows.groupBy(*key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_last"), *aggregates
    )
    columns = (name if name in key else f"_last.{name}" for name in rows.columns)
    return grouped.select(*columns, *grouped.columns[len(key) + 1 :])


def with_group_values(
    rows: DataFrame, key: Sequence[str], spread_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``key``. Null keys form a group.

    Groups are pre-aggregated and joined back to the rows, which are salted by ``spread_by``. Aggregates
    are replicated only to the salts present in the group, so hot keys spread out and small groups stay
    cheap. ``rows`` is evaluated twice, so materialize it first if it is expensive.
    """
    salted = rows.withColumns(
        {"_group": F.struct(*key), "_salt": F.pmod(F.hash(spread_by), NUM_SALTS)}
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated = (
        salted.groupBy("_group")
        .agg(F.collect_set("_salt").alias("_salt"), *agg_exprs)
        .withColumn("_salt", F.explode("_salt"))
    )
    # Force a sort-merge join: both sides grow with the data, so a low size estimate must not trigger a broadcast.
    return salted.join(aggregated.hint("merge"), ["_group", "_salt"]).drop(
        "_group", "_salt"
    )
