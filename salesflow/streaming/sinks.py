"""Streaming sinks that commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesflow.operators.upsert import STAMP_COLUMNS
from salesflow.sources.folders import Materializer, scratch
from salesflow.sources.ledger import UpsertTable
from salesflow.sources.store import Changes, Store


def create_empty_df(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's columns, for seeding an upsert table."""
    columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in stream.dtypes)
    return stream.sparkSession.range(0).select(*columns).where("false")


def build_idempotent_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    compute_changes: Callable[[DataFrame, Materializer], Changes],
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch's changes together with its batch ID.

    Spark may replay the last batch after a restart, so batch IDs already committed are skipped.
    Batch IDs reset with a new checkpoint, so they are tracked per query ID.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        commit_key = f"stream {name} {query_id}"
        if batch_id <= store.notes.get(commit_key, -1):
            return
        with scratch(store.spark) as materialize:
            store.publish(
                compute_changes(batch_df, materialize), **{commit_key: batch_id}
            )

    checkpoint_dir = store.root / f"checkpoints/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_dir.path
    ).foreachBatch(commit_batch)


def build_decision_writer(
    store: Store,
    stream: DataFrame,
    facts: UpsertTable,
    decisions: UpsertTable,
    compute_decisions: Callable[[DataFrame], DataFrame],
    key_prefix_length: int = 1,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into ``facts`` and recomputes affected decisions.

    Facts are grouped by their first ``key_prefix_length`` key columns, which must also be a prefix
    of the ``decisions`` key. ``compute_decisions`` may receive duplicate facts.
    """

    def compute_changes(batch_df: DataFrame, materialize: Materializer) -> Changes:
        incoming_df = materialize(batch_df)
        affected_df = (
            facts.lookup(store, incoming_df, key_prefix_length)
            .drop(*STAMP_COLUMNS)
            .unionByName(incoming_df)
        )
        return {
            **facts.set(store, incoming_df),
            **decisions.set(store, compute_decisions(affected_df), near=incoming_df),
        }

    empty_df = create_empty_df(stream)
    store.publish(
        {
            **facts.seed(store, empty_df),
            **decisions.seed(store, compute_decisions(empty_df)),
        }
    )
    return build_idempotent_writer(stream, store, decisions.table, compute_changes)
