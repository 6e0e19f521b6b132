"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName
from salesflow.sources.folders import Materializer


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    materializer: Materializer,
    **amounts: Column,
) -> DataFrame:
    """Add a per-group cumulative sum of each amount, including the current row.

    Rows are range-partitioned and summed within each partition. Only the partition totals are
    shuffled to a single task, so a group can be as large as the table. An empty ``key`` treats the
    whole table as one group. Null keys form a group, and ties are ordered nondeterministically.
    """
    # Range boundaries are sampled, so materialize before reuse to keep the partitions stable.
    partitioned = materializer(
        df.repartitionByRange(*key, *order).withColumn("_range", F.spark_partition_id())
    )
    partitioned = partitioned.withColumn("_part", F.struct("_range", *key)).drop(
        "_range"
    )

    partition_totals = partitioned.groupBy("_part").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = (
        Window.partitionBy(*(F.col("_part")[name] for name in key))
        .orderBy("_part._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        )
    )
    cumulative_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_offsets")[name] + F.sum(amount).over(cumulative_window)
        for name, amount in amounts.items()
    }
    with_offsets = partitioned.join(
        partition_totals.select("_part", offsets.alias("_offsets")), "_part"
    )
    return with_offsets.withColumns(running_totals).drop("_part", "_offsets")
