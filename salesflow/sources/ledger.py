"""Keyed tables with incremental upserts whose cost is proportional to the size of the change.

Each table is range-partitioned into files, tracked by the min and max of its leading key column. A load
rewrites only the files whose range contains one of its keys, and the commit still references all others.
IDs increase over time and updates affect recent ones, so historical files are left untouched, and reads
never need a shuffle.

Rows retain their version stamps, so the latest version wins even if loads and streams deliver out of order.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import bind
from salesflow.operators.groups import union_all
from salesflow.operators.upsert import STAMP_COLUMNS, fold, with_version_stamps
from salesflow.schemas import LINE_KEY, ORDER_KEY, PARTY_COLUMNS
from salesflow.sources.store import Changes, Part, Rewrite, Store

# Maximum number of versions per key that a single task can handle without significant skew.
_SMALL_UPSERT_THRESHOLD = 1000


@dataclass(frozen=True)
class UpsertTable:
    """A store table with one row per key, and the rules ``fold`` uses to merge row versions.

    Set ``bulky`` when rows carry large payloads, so counting keys is far cheaper than shuffling rows.
    """

    table: str
    key: Sequence[str]
    insert_only: Sequence[str] = ()
    newest_by: str | None = None
    bulky: bool = False

    def seed(self, store: Store, df: DataFrame | None) -> Changes:
        """Return the change that initializes the table, if missing, from one row per key or stamped versions."""
        if self.table in store.tables:
            return {}
        if _has_version_stamps(df):
            return self.rebuild(store, None, df)
        return {self.table: lambda: self._rewrite(self._in_ranges(df), [])}

    def rebuild(
        self, store: Store, start: DataFrame | None, versions: DataFrame
    ) -> Changes:
        """Return the change that rebuilds the table by merging versions into ``start`` (see ``seed``)."""
        if _has_version_stamps(start):
            start = self._without_hot_keys(start)
        return {
            self.table: lambda: self._rewrite(
                self._merged(start, versions), store.parts(self.table)
            )
        }

    def add(
        self,
        store: Store,
        versions: DataFrame,
        start: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> Changes:
        """Return the change that upserts stamped versions, seeding from ``start`` if the table is missing.

        Columns absent from ``versions`` keep their values. If ``versions`` is expensive to compute, pass
        ``near`` to prune files instead; it must contain every leading key value in ``versions``.
        """
        if self.table not in store.tables:
            return self.rebuild(store, start, versions)

        def build_rewrite() -> Rewrite | None:
            affected_parts = self._touched(store, versions if near is None else near)
            if affected_parts is None:
                return None
            return self._rewrite(
                self._merged(store.read_parts(self.table, affected_parts), versions),
                affected_parts,
            )

        return {self.table: build_rewrite}

    def set(
        self, store: Store, df: DataFrame, near: DataFrame | None = None
    ) -> Changes:
        """Return the change that upserts unstamped rows as the latest versions of their keys."""
        return self.add(
            store, with_version_stamps(df, serial=F.lit(store.version)), near=near
        )

    def replace(self, store: Store, ids: DataFrame, df: DataFrame) -> Changes:
        """Return the change that deletes all rows whose leading key is in ``ids`` and inserts ``df``."""

        def build_rewrite() -> Rewrite:
            affected_parts = self._touched(store, ids) or []
            unchanged_df = store.read_parts(self.table, affected_parts).join(
                ids, self.key[0], "anti"
            )
            return self._rewrite(
                self._in_ranges(unchanged_df.unionByName(df)), affected_parts
            )

        return {self.table: build_rewrite}

    def lookup(
        self, store: Store, batch_df: DataFrame, num_key_columns: int = 1
    ) -> DataFrame:
        """Return the stamped rows that match the batch on the first ``num_key_columns`` key columns."""
        join_keys = list(self.key[:num_key_columns])
        candidates_df = store.read_parts(
            self.table, self._touched(store, batch_df) or []
        )
        return candidates_df.join(
            batch_df.select(*join_keys).distinct(), join_keys, "semi"
        )

    def read(self, store: Store, *columns: str) -> DataFrame:
        """Read the current table, optionally selecting only the given columns."""
        return store.read(self.table).select(*columns or "*")

    def read_differing(self, store: Store, other: Store) -> DataFrame:
        """Read the files that are in ``store`` but not in the ``other`` version of it."""
        parts = set(store.parts(self.table)) - set(other.parts(self.table))
        return store.read_parts(self.table, sorted(parts)).drop(*STAMP_COLUMNS)

    def fold(
        self, versions: DataFrame, preserved_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Merge versions into one stamped row per key, also treating ``preserved_columns`` as insert-only."""
        insert_only_columns = [
            name for name in self.insert_only if name in versions.columns
        ]
        return fold(
            versions,
            self.key,
            [*insert_only_columns, *preserved_columns],
            self.newest_by,
        )

    def fold_in_ranges(self, versions: DataFrame) -> DataFrame:
        """Return the result of ``fold``, range-partitioned and sorted by key."""
        partitioned_df = self._in_ranges(self._without_hot_keys(versions))
        return self.fold(partitioned_df) if self.bulky else partitioned_df

    def _without_hot_keys(self, versions: DataFrame) -> DataFrame:
        """Pre-merge versions to avoid skewed range partitions. Bulky tables skip this if they have no hot key."""
        if (
            self.bulky
            and versions.groupBy(self.key[0])
            .count()
            .where(F.col("count") > _SMALL_UPSERT_THRESHOLD)
            .isEmpty()
        ):
            return versions
        return self.fold(versions)

    def _merged(self, existing_df: DataFrame | None, versions: DataFrame) -> DataFrame:
        if existing_df is None:
            return self.fold_in_ranges(versions)
        versions = self._without_hot_keys(versions)
        preserved_columns = [
            name for name in existing_df.columns if name not in versions.columns
        ]
        existing_df = (
            existing_df.drop("first_stamp") if preserved_columns else existing_df
        )
        return self.fold(
            self._in_ranges(union_all(existing_df, versions)), preserved_columns
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)

    def _rewrite(self, df: DataFrame, replaced_parts: list[Part]) -> Rewrite:
        return Rewrite(df, replaced_parts, self._lead(df))

    def _lead(self, df: DataFrame) -> Column:
        """Return the leading key as a number or string that can be stored in a commit. Nulls sort first."""
        leading_key = F.col(self.key[0])
        if dict(df.dtypes)[self.key[0]] in ("int", "bigint"):
            return F.coalesce(leading_key, F.lit(-(2**63)))
        return F.coalesce(leading_key.cast("string"), F.lit(""))

    def _touched(self, store: Store, df: DataFrame) -> list[Part] | None:
        """Return the parts that may contain a key in ``df``, or None if ``df`` is empty.

        Only the minimum key between consecutive parts' lower bounds is collected to the driver.
        """
        parts = store.parts(self.table)
        leading_key = self._lead(df)
        lower_bounds = sorted({part.low for part in parts} - {None})
        by_range = df.groupBy(
            *([_bisect_right(lower_bounds, leading_key)] if lower_bounds else [])
        )
        keys = sorted(
            {
                row.least
                for row in by_range.agg(F.min(leading_key).alias("least")).collect()
            }
            - {None}
        )

        def may_contain_key(part: Part) -> bool:
            index = bisect_left(keys, part.low)
            return index < len(keys) and keys[index] <= part.high

        return (
            [part for part in parts if part.low is None or may_contain_key(part)]
            if keys
            else None
        )


def _has_version_stamps(df: DataFrame | None) -> bool:
    return df is not None and set(STAMP_COLUMNS) <= set(df.columns)


def _bisect_right(bounds: list[int] | list[str], value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    element_type = "string" if isinstance(bounds[0], str) else "bigint"
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{element_type}>")
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(target: Column, count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) <= target, count + step
        ).otherwise(count)

    return bind(
        value,
        lambda target: F.aggregate(
            steps, F.lit(0), lambda acc, step: advance(target, acc, step)
        ),
    )


ORDERS = UpsertTable("orders", ORDER_KEY, PARTY_COLUMNS, bulky=True)
ITEMS = UpsertTable("items", LINE_KEY, bulky=True)
SELLERS = UpsertTable("sellers", ("seller_id",))
TOKENS = UpsertTable("tokens", ("seller_id",), ("obtained_at",))
STATES = UpsertTable("states", ("state_hash",))
