"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Texts are split on whitespace, lowercased (ASCII only) and terminated with an end-of-text token. Tokens
are identified by 64-bit hashes. The most frequent tokens are predicted from their context. The rest share
a single class, whose probability is predicted the same way and then split by exact token counts. Tasks
therefore hold only fixed-size tables, while the full vocabulary stays in a DataFrame and is joined in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    map_text_batches,
    slice_batches,
    make_struct_array,
    unique_counts,
)
from salesflow.llm.columns import with_struct_fields
from salesflow.llm.maxent import (
    FEATURES,
    MAX_WEIGHT,
    OUTCOMES,
    ClassTree,
    accumulate_gradient,
    build_class_tree,
    unpack_gradient,
    lookup_leaves,
    log_probabilities,
    tokenise,
)
from salesflow.session import configure_session
from salesflow.sources.folders import materialize, scratch

# Additive smoothing, applied to every token count and to one placeholder for all out-of-vocabulary tokens.
SMOOTHING = 0.1

# Added to an outcome's expected count to keep weight updates small for rare features.
_DAMPING = 8.0
_GRADIENT_BLOCKS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its ``vocabulary`` (``token``, ``count``), smoothed leaf ``masses`` and weights."""

    vocabulary: DataFrame
    train_tokens: int
    masses: np.ndarray
    classes: ClassTree
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    steps: int = 4,
    epochs: int = 1,
    table_bits: int = 17,
    max_leaves: int = 1 << 18,
) -> LanguageModel:
    """Train on all texts, starting from their smoothed unigram model. Rows are not deduplicated.

    Each epoch splits the documents into ``steps`` mini-batches. For each batch, tasks compute partial
    gradients, Spark aggregates them, and the weights are updated once. The result is independent of
    partitioning, up to rounding error. The table has ``2 ** table_bits`` slots of 16 weights each, and at
    most ``max_leaves`` tokens get their own leaf. If ``docs`` is empty, every text has probability 1.
    """
    configure_session(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token LONG, count LONG"
    )
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = vocabulary.select(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    top_tokens = _most_frequent_tokens(vocabulary, max_leaves)
    top_counts = top_tokens["count"].to_numpy()
    rare_mass = (
        n_tokens - top_counts.sum() + SMOOTHING * (n_distinct - len(top_tokens) + 1)
    )
    masses = np.append(top_counts + SMOOTHING, rare_mass)
    classes = build_class_tree(top_tokens["token"].to_numpy(), masses)

    weights = np.zeros((1 << table_bits, OUTCOMES), np.float32)
    # Each task shuffles one value per weight, so it should process at least that many tokens.
    n_partitions = max(1, math.ceil(n_tokens / steps / weights.size))
    for step in range(epochs * steps):
        batch = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step % steps)
        sums = _compute_gradient(
            batch.select("text").coalesce(n_partitions), classes, weights
        )
        weights = np.clip(
            weights + _scale_gradient(*unpack_gradient(sums)) / math.sqrt(1 + step),
            -MAX_WEIGHT,
            MAX_WEIGHT,
        )
    return LanguageModel(vocabulary, n_tokens, masses, classes, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, token counts and scores, dropping all other columns.

    ``n_known`` is how many of the ``n_tokens`` were seen in training. ``score`` is the log10 probability
    of the whole text, and ``base_score`` is the same under the smoothed unigram model. A null text is
    scored as a single end-of-text token.
    """
    spark = configure_session(docs.sparkSession)
    shared = spark.sparkContext.broadcast(
        (tuple(model.classes), model.weights, np.log10(model.masses))
    )
    schema = "n_tokens LONG, leaf_logs DOUBLE, mass_logs DOUBLE, rare ARRAY<LONG>"
    with scratch(spark) as checkpoint:
        scored = with_struct_fields(
            docs.select("doc_id", "text"),
            map_text_batches(partial(_score_batch, shared), schema),
        )
        scored = scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
        scored = checkpoint(scored.drop("text"))
        seen_rare_stats = (
            scored.select("row", F.explode("rare").alias("token"))
            .join(model.vocabulary, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_seen"),
                F.sum(F.log10(F.col("count") + SMOOTHING)).alias("seen_logs"),
            )
        )
        n_tokens = F.col("n_tokens")
        n_rare = F.col("n_rare")
        n_unseen = n_rare - F.zeroifnull("n_seen")
        rare_logs = F.zeroifnull("seen_logs") + n_unseen * math.log10(SMOOTHING)
        return materialize(
            scored.join(seen_rare_stats, "row", "left").select(
                "doc_id",
                "n_tokens",
                (n_tokens - n_unseen).alias("n_known"),
                (
                    F.col("mass_logs")
                    + rare_logs
                    - n_tokens * math.log10(model.masses.sum())
                ).alias("base_score"),
                (
                    F.col("leaf_logs")
                    + rare_logs
                    - n_rare * math.log10(model.masses[-1])
                ).alias("score"),
            )
        )


def _most_frequent_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return all tokens above the lowest count cutoff that leaves at most ``limit`` tokens."""
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) > limit
    ]
    return (
        vocabulary.where(F.col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .sort_by("token")
    )


def _compute_gradient(
    texts: DataFrame, classes: ClassTree, weights: np.ndarray
) -> np.ndarray:
    """Aggregate the ``accumulate_gradient`` sums over all texts. Each block is reduced by a single task."""
    shared = texts.sparkSession.sparkContext.broadcast((tuple(classes), weights))
    partial_blocks = texts.mapInArrow(
        partial(_task_gradient, shared), "block LONG, sums BINARY"
    )
    reduced_blocks = (
        partial_blocks.repartition("block")
        .mapInArrow(_sum_gradient_blocks, partial_blocks.schema)
        .toArrow()
    )
    shared.destroy()
    sums = np.zeros((OUTCOMES + 1) * len(weights), np.float32)
    block_views = np.array_split(sums, _GRADIENT_BLOCKS)
    for row in reduced_blocks.to_pylist():
        block_views[row["block"]] += np.frombuffer(row["sums"], np.float32)
    return sums


def _scale_gradient(gradient: np.ndarray, slot_counts: np.ndarray) -> np.ndarray:
    """Scale the gradient to approximate log(observed / expected counts), divided by the number of features."""
    return (
        2
        * gradient
        / (slot_counts[:, None] / OUTCOMES + np.abs(gradient) / 2 + _DAMPING)
        / len(FEATURES)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", max_bytes=8 << 20, max_rows=100_000):
        tokens, counts = unique_counts(
            np.concatenate(
                [tokenise(chunk["text"])[0] for chunk in slice_batches([batch], "text")]
            )
        )
        yield pa.record_batch({"token": tokens, "count": counts})


def _task_gradient(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classes = ClassTree(*shared.value[0])
    weights = shared.value[1]
    sums = np.zeros((OUTCOMES + 1) * len(weights), np.float32)
    for batch in slice_batches(batches, "text"):
        tokens, offsets = tokenise(batch["text"])
        accumulate_gradient(
            sums, classes, weights, lookup_leaves(classes, tokens), offsets
        )
    blocks = np.array_split(sums, _GRADIENT_BLOCKS)
    yield _pack_gradient_blocks(
        {block_id: block for block_id, block in enumerate(blocks) if block.any()}
    )


def _sum_gradient_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for row in batch.to_pylist():
            partial_sums = np.frombuffer(row["sums"], np.float32).astype(np.float64)
            totals[row["block"]] = totals.get(row["block"], 0) + partial_sums
    yield _pack_gradient_blocks(totals)


def _pack_gradient_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array(
        [block.astype(np.float32).tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch({"block": pa.array(list(blocks), pa.int64()), "sums": sums})


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> pa.Array:
    classes, (weights, log_masses) = ClassTree(*shared.value[0]), shared.value[1:]
    tokens, offsets = tokenise(batch["text"])
    leaves = lookup_leaves(classes, tokens)
    is_rare = leaves == len(classes.tokens)
    rare_offsets = np.searchsorted(np.flatnonzero(is_rare), offsets).astype(np.int32)
    return make_struct_array(
        n_tokens=np.diff(offsets),
        leaf_logs=np.add.reduceat(
            log_probabilities(classes, weights, leaves, offsets), offsets[:-1]
        ),
        mass_logs=np.add.reduceat(
            np.where(is_rare, 0, log_masses[leaves]), offsets[:-1]
        ),
        rare=pa.ListArray.from_arrays(rare_offsets, tokens[is_rare]),
    )
