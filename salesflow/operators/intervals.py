"""Point-in-interval range joins on timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.times import truncate_to_day

NUM_SALTS = 256


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    key_col: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start_col <= time_col <= end_col``.

    The join is binned by day, so a point is compared only with intervals that overlap its day. Points
    are salted, and intervals are replicated only to the salts present for that key and day. This
    spreads hot keys across many tasks with little replication for low-volume keys.
    """
    salt = F.pmod(F.hash(*points.columns), NUM_SALTS)
    salted_points = points.withColumns(
        {"_day": truncate_to_day(time_col), "_salt": salt}
    )
    salts = salted_points.groupBy(key_col, "_day").agg(
        F.collect_set("_salt").alias("_salt")
    )
    salted_intervals = (
        intervals.where(F.col(start_col) <= F.col(end_col))
        .withColumn(
            "_day",
            F.explode(F.sequence(truncate_to_day(start_col), truncate_to_day(end_col))),
        )
        .join(salts.hint("merge"), [key_col, "_day"])
        .withColumn("_salt", F.explode("_salt"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded rows and could trigger a broadcast.
    return (
        salted_points.join(salted_intervals.hint("merge"), [key_col, "_day", "_salt"])
        .where(F.col(time_col).between(F.col(start_col), F.col(end_col)))
        .drop("_day", "_salt")
    )
