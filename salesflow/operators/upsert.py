"""Upserts and updates by key, each implemented as a single aggregation.

Row versions are ordered by their *version stamps*; unstamped rows are older than any stamped row.
For each key, insert-only columns come from the earliest version and all other columns from the
latest, including nulls. Partial aggregation before the shuffle reduces a hot key to one row per
task. The merge is idempotent and independent of ordering and batching, which makes restarts and
late-arriving data safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column
from salesflow.operators.groups import union_all

STAMP_COLUMNS = ("first_stamp", "last_stamp")
_STAMP_TYPE = (
    "struct<is_change boolean, at timestamp_ntz, serial bigint, pos int, line_pos int>"
)


def with_version_stamps(
    df: DataFrame,
    timestamp: ColumnOrName | None = None,
    serial: ColumnOrName | None = None,
    pos: ColumnOrName | None = None,
    line_pos: ColumnOrName | None = None,
    *,
    stored: bool = False,
) -> DataFrame:
    """Add version stamps from the given columns. ``stored`` rows sort before other stamped rows."""
    order_columns = (timestamp, serial, pos, line_pos)
    stamp_fields = (
        F.lit(None) if column is None else as_column(column) for column in order_columns
    )
    stamp = F.struct(F.lit(not stored), *stamp_fields).cast(_STAMP_TYPE)
    return df.withColumns(dict.fromkeys(STAMP_COLUMNS, stamp))


def fold(
    versions: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    newest_by: str | None = None,
) -> DataFrame:
    """Merge row versions into one stamped row per key. Null keys compare as equal.

    If ``newest_by`` is set, the version with the greatest value in that column is the latest, and
    version stamps only break ties.
    """
    earliest_columns = ["first_stamp", *insert_only]
    latest_columns = [newest_by, "last_stamp"] if newest_by else ["last_stamp"]
    latest_columns += [
        name
        for name in versions.columns
        if name not in (*key, *earliest_columns, *latest_columns)
    ]
    field_paths = {name: f"_first.{name}" for name in earliest_columns} | {
        name: f"_last.{name}" for name in latest_columns
    }
    return (
        versions.groupBy(*key)
        .agg(
            F.min(F.struct(*earliest_columns)).alias("_first"),
            F.max(F.struct(*latest_columns)).alias("_last"),
        )
        .select(*(field_paths.get(name, name) for name in versions.columns))
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
    newest_by: str | None = None,
) -> DataFrame:
    """Return ``target`` with the version-stamped changes upserted. Rows are never deleted.

    Columns missing from ``changes`` keep their existing values and are null in inserted rows.
    """
    target_only_columns = [
        name for name in target.columns if name not in changes.columns
    ]
    return fold(
        union_all(target, changes), key, [*insert_only, *target_only_columns], newest_by
    ).drop(*STAMP_COLUMNS)


def update_existing(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply changes like ``upsert``, but ignore keys that are not already in ``target``."""
    flagged_target = target.withColumn("_exists", F.lit(True))
    return upsert(flagged_target, changes, key).where("_exists").drop("_exists")
