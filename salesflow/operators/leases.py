"""Track the active lease per key, where a candidate is accepted only once the current lease expires.

Each acceptance depends on the previous one, which window functions cannot express. Instead, each key's
timeline is partitioned into slices. Each slice independently computes its final state for every candidate
that could be accepted first. Only these summaries are processed sequentially, with one lookup per slice,
and each slice is then scanned from its resolved initial state.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from salesflow.session import register_module_by_value

register_module_by_value(__name__)

SLICE_TICKS = 86_400

_SLICE_KEY_FIELDS = dict.fromkeys(["key", "slice"], pa.int64())
_SUMMARY_SCHEMA = pa.schema(
    _SLICE_KEY_FIELDS
    | dict.fromkeys(["entries", "exits", "renewals"], pa.list_(pa.int64()))
)
_INITIAL_STATE_SCHEMA = pa.schema(_SLICE_KEY_FIELDS | {"since": pa.int64()})
_ROWS_PER_BATCH = 256


def with_held_lease(ticks: DataFrame, slice_ticks: int = SLICE_TICKS) -> DataFrame:
    """Add a ``held`` column with the ``lease`` that was active at the start of each tick.

    ``ticks`` must be materialized and have one row per ``key`` and ``tick``. A row with a null tick
    defines the key's initial lease and is excluded from the output; a key without one never holds a lease.
    A lease can be replaced from its ``renew_from`` tick onwards, or never if that is null. It is then
    replaced by the first subsequent row with a non-null ``renew_from``.
    """
    sliced = ticks.withColumn("slice", F.floor(F.col("tick") / slice_ticks))
    summaries = _repartition_and_sort(
        sliced.select("key", "slice", "tick", "renew_from"), ["key", "slice"], "tick"
    )
    summaries = summaries.mapInArrow(
        _summarise_slices, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    initial_states = _repartition_and_sort(summaries, ["key"], "slice")
    initial_states = initial_states.mapInArrow(
        _resolve_initial_states, from_arrow_schema(_INITIAL_STATE_SCHEMA)
    )

    join_key = F.struct(
        F.col("key").cast("long").alias("key"),
        F.col("tick").cast("long").alias("since"),
    )
    seed_rows = initial_states.select(F.struct("key", "since").alias("_held"), "slice")
    seed_rows = (
        seed_rows.join(ticks.withColumn("_held", join_key), "_held")
        .drop("_held")
        .withColumn("tick", F.lit(None))
    )
    df = _repartition_and_sort(
        sliced.where("tick IS NOT NULL").unionByName(seed_rows),
        ["key", "slice"],
        "tick",
    )
    schema = StructType([*df.schema, StructField("held", df.schema["lease"].dataType)])
    return df.mapInArrow(_scan_leases, schema).where("tick IS NOT NULL").drop("slice")


def _repartition_and_sort(
    df: DataFrame, partition_cols: list[str], sort_col: str
) -> DataFrame:
    return df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, sort_col
    )


def _summarise_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    summaries = (
        _summarise_slice(*slice_key, group)
        for slice_key, group in groupby(rows, itemgetter(0, 1))
    )
    for chunk in batched(summaries, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _SUMMARY_SCHEMA)


def _summarise_slice(key: int, slice_id: int | None, rows: Iterable[tuple]) -> dict:
    """Compute the slice's final lease for each candidate that could be accepted first.

    ``entries`` holds the candidate ticks; ``exits`` and ``renewals`` hold each final tick and ``renew_from``.
    """
    candidates = [
        (tick, renew_from)
        for *_, tick, renew_from in rows
        if renew_from is not None or tick is None
    ]
    entry_ticks = [tick for tick, _ in candidates]
    final_states = list(candidates)
    for idx in reversed(range(len(candidates) - 1)):
        next_idx = bisect_left(entry_ticks, candidates[idx][1], idx + 1)
        if next_idx < len(candidates):
            final_states[idx] = final_states[next_idx]
    exit_ticks, renewal_ticks = zip(*final_states) if final_states else ((), ())
    return {
        "key": key,
        "slice": slice_id,
        "entries": entry_ticks,
        "exits": exit_ticks,
        "renewals": renewal_ticks,
    }


def _resolve_initial_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the tick (``since``) at which each slice's initial lease began, skipping keys with no lease."""
    current_key = since = renew_from = None
    for batch in batches:
        initial_states = []
        for idx, (key, slice_id) in enumerate(
            zip(batch["key"].to_pylist(), batch["slice"].to_pylist())
        ):
            if slice_id is None:
                current_key = key
                since = None
                renew_from = batch["renewals"][idx][0].as_py()
            elif key == current_key:
                initial_states.append({"key": key, "slice": slice_id, "since": since})
                entry_ticks = batch["entries"][idx].values.to_numpy()
                if renew_from is not None and (
                    accepted_idx := entry_ticks.searchsorted(renew_from)
                ) < len(entry_ticks):
                    since, renew_from = (
                        batch[name][idx][accepted_idx].as_py()
                        for name in ("exits", "renewals")
                    )
        yield pa.RecordBatch.from_pylist(initial_states, _INITIAL_STATE_SCHEMA)


def _scan_leases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_slice_key = renew_from = carried_lease = None
    for batch in batches:
        leases = batch["lease"]
        # Index 0 holds the lease carried over from the previous batch.
        lease_lookup = pa.concat_arrays(
            [
                pa.nulls(1, leases.type) if carried_lease is None else carried_lease,
                leases,
            ]
        )
        rows = zip(
            *(
                batch[name].to_pylist()
                for name in ("key", "slice", "tick", "renew_from")
            )
        )
        active_idx, active_indices = 0, []
        for idx, (*slice_key, tick, new_renew_from) in enumerate(rows, start=1):
            if slice_key != current_slice_key:
                current_slice_key = slice_key
                active_idx = None
                renew_from = None
            active_indices.append(active_idx)
            if tick is None or (
                None not in (new_renew_from, renew_from) and tick >= renew_from
            ):
                active_idx, renew_from = idx, new_renew_from
        carried_lease = lease_lookup.take(pa.array([active_idx], pa.int64()))
        yield batch.append_column(
            "held", lease_lookup.take(pa.array(active_indices, pa.int64()))
        )
