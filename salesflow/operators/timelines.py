"""Skew-resistant window operations that split each key's rows into time slices.

A window partitioned by key alone would sort a hot key in one task. Here each time slice is
processed independently, and only its boundary rows (first and last) are combined across slices.
A window partition therefore holds either one slice of a key or up to two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_TEMP_COLUMNS = ("_slice", "_opens", "_closes", "_lane")


class Timeline:
    """Per-key windows. ``order`` must be a total order in which ``slice_by`` is non-decreasing."""

    def __init__(
        self, key: Sequence[str], order: Sequence[str], slice_by: ColumnOrName
    ):
        self._key = key
        self._order = order
        self._slice_by = as_column(slice_by)
        self._in_slice = Window.partitionBy(*key, "_slice").orderBy(*order)
        # A key's boundary rows share a partition (null ``_lane``); other rows are split by slice.
        self._along_edges = Window.partitionBy(*key, "_lane").orderBy("_slice", *order)

    def with_neighbours(self, df: DataFrame, value: ColumnOrName) -> DataFrame:
        """Add ``previous`` and ``following``, the lag and lead of ``value``."""
        return self._neighbours(self._sliced(df), value).drop(*_TEMP_COLUMNS)

    def with_running_total(self, df: DataFrame, amount: ColumnOrName) -> DataFrame:
        """Add ``running_total``, the inclusive cumulative sum. ``amount`` must not be null."""
        cumulative_window = self._in_slice.rowsBetween(*_CUMULATIVE_FRAME)
        slice_total = F.when(F.col("_closes"), F.col("running_total")).otherwise(0)
        preceding_total = (
            F.sum(slice_total).over(self._along_edges.rowsBetween(*_CUMULATIVE_FRAME))
            - slice_total
        )
        return (
            self._sliced(df)
            .withColumn("running_total", F.sum(amount).over(cumulative_window))
            .withColumn("_earlier", preceding_total)
            .withColumn(
                "running_total",
                F.col("running_total") + F.first("_earlier").over(cumulative_window),
            )
            .drop("_earlier", *_TEMP_COLUMNS)
        )

    def spells(self, df: DataFrame, value_column: str, time_column: str) -> DataFrame:
        """Return one row per spell, a run of consecutive equal values (gaps and islands).

        Nulls compare as equal. The result has the key and value columns, a 1-based ``spell_no``,
        ``row_count``, ``first_at`` and ``last_at`` (the ``time_column`` of the first and last
        rows), ``previous_value`` and ``following_at``.
        """
        segments = self._pieces(df, value_column, time_column)
        segment_order = F.struct("_slice", "_piece")
        return (
            Timeline(self._key, ["_piece"], "_slice")
            ._with_spell_numbers(segments, value_column)
            .groupBy(*self._key, "spell_no", value_column)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min_by("first_at", segment_order).alias("first_at"),
                F.max_by("last_at", segment_order).alias("last_at"),
                F.min_by("previous.value", segment_order).alias("previous_value"),
                F.max_by("following.first_at", segment_order).alias("following_at"),
            )
        )

    def _pieces(self, df: DataFrame, value_column: str, time_column: str) -> DataFrame:
        """Aggregate runs of equal values into per-slice segments, numbered from 1 as ``_piece``."""
        value_changed = ~F.struct(value_column).eqNullSafe(
            F.lag(F.struct(value_column)).over(self._in_slice)
        )
        return (
            df.withColumn("_slice", self._slice_by)
            .withColumns(
                {"_changes": value_changed, "_row": F.row_number().over(self._in_slice)}
            )
            .withColumn(
                "_piece",
                F.count_if("_changes").over(
                    self._in_slice.rowsBetween(*_CUMULATIVE_FRAME)
                ),
            )
            .groupBy(*self._key, "_slice", "_piece", value_column)
            .agg(
                F.count("*").alias("row_count"),
                F.min_by(time_column, "_row").alias("first_at"),
                F.max_by(time_column, "_row").alias("last_at"),
            )
        )

    def _with_spell_numbers(self, segments: DataFrame, value_column: str) -> DataFrame:
        """Add ``spell_no``. Only the first segment of a slice can continue the previous spell."""
        is_spell_start = F.isnull("previous") | ~F.equal_null(
            "previous.value", value_column
        )
        segment_offset = F.col("_piece") - 1
        new_spell_count = F.when(F.col("_opens"), is_spell_start.cast("int")).otherwise(
            segment_offset
        )
        boundary_spell_no = F.sum(new_spell_count).over(
            self._along_edges.rowsBetween(*_CUMULATIVE_FRAME)
        )
        first_spell_no = F.first("_at_edge").over(
            self._in_slice.rowsBetween(*_CUMULATIVE_FRAME)
        )
        segment_summary = F.struct(F.col(value_column).alias("value"), "first_at")
        return (
            self._neighbours(self._sliced(segments), segment_summary)
            .withColumn("_at_edge", boundary_spell_no)
            .withColumn("spell_no", first_spell_no + segment_offset)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        boundary_flags = {
            "_opens": F.lag(F.lit(False), default=True).over(self._in_slice),
            "_closes": F.lead(F.lit(False), default=True).over(self._in_slice),
        }
        partition_key = F.when(
            ~(F.col("_opens") | F.col("_closes")), F.struct("_slice")
        )
        sliced = df.withColumn("_slice", self._slice_by)
        return sliced.withColumns(boundary_flags).withColumn("_lane", partition_key)

    def _neighbours(self, sliced: DataFrame, value: ColumnOrName) -> DataFrame:
        slice_neighbours = {
            "previous": F.lag(value).over(self._in_slice),
            "following": F.lead(value).over(self._in_slice),
        }
        boundary_lag = F.lag(value).over(self._along_edges)
        boundary_lead = F.lead(value).over(self._along_edges)
        return sliced.withColumns(slice_neighbours).withColumns(
            {
                "previous": F.when(F.col("_opens"), boundary_lag).otherwise(
                    F.col("previous")
                ),
                "following": F.when(F.col("_closes"), boundary_lead).otherwise(
                    F.col("following")
                ),
            }
        )
