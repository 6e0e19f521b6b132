"""Mix sources to target weights, with exact word budgets.

Each source's documents are ordered by a hash and sampled in that order until its budget is met, over as
many epochs as needed. Only keys and sizes are sorted and summed. This yields one cutoff per source,
which each document's hash is compared against, so the text itself is never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.columns import look_up, with_struct_fields, word_count
from salesflow.operators.running import with_running_totals
from salesflow.session import configure_session
from salesflow.sources.folders import Materializer, materialize, scratch


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    with scratch(docs.sparkSession) as checkpoint:
        order = [F.asc_nulls_last("source")]
        ranked = with_running_totals(
            checkpoint(docs.select("source").distinct()),
            [],
            order,
            checkpoint,
            rank=F.lit(1),
        )
        weight = F.lit([float(weight) for weight in cycle])[
            (F.col("rank") - 1) % len(cycle)
        ]
        return materialize(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, ``source_size``, source ``target`` and sampled amount (``taken``).

    Sizes are word counts unless ``size`` supplies token counts. ``total``, which defaults to the corpus
    size, is allocated by the ``weight`` of each ``source``. A target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources. Each source contributes its
    target rounded to an integer: all documents equally often, then some once more, and one partially.

    Sources without a positive weight contribute nothing, and repeated weights for a source are summed.
    Rows with the same source, id and size all count and are sampled equally; if the cutoff falls on
    them, the budget is missed by less than the number of such rows.
    """
    spark = configure_session(docs.sparkSession)
    size = word_count("text") if size is None else F.zeroifnull(size).cast("long")
    docs = with_struct_fields(docs, F.struct(size.alias("size")))
    source_key, size = F.struct("source"), F.col("size")
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "size")

    with scratch(spark) as checkpoint:
        sizes_by_hash = checkpoint(
            docs.groupBy(source_key.alias("key"), sample_hash.alias("draw")).agg(
                F.sum("size").alias("size"), F.count("*").alias("copies")
            )
        )
        budgets = checkpoint(
            _compute_budgets(sizes_by_hash, weights, total, max_epochs, checkpoint)
        )
        cutoffs = materialize(
            budgets.join(
                _find_cutoffs(sizes_by_hash, budgets, checkpoint), "key", "left"
            )
        )

    def compute_allocation(cutoff: Column) -> Column:
        last_epoch = (
            F.when(sample_hash < cutoff["draw"], size)
            .when(sample_hash == cutoff["draw"], cutoff["part"])
            .otherwise(0)
        )
        return F.struct(
            cutoff["source_size"].alias("source_size"),
            cutoff["target"].alias("target"),
            (cutoff["epochs"] * size + last_epoch).alias("taken"),
        )

    return look_up(docs, source_key, cutoffs, compute_allocation)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix`` and return one row per document and 1-based ``epoch``, with its ``n_words``.

    The text that exhausts a source's budget is truncated after the last word that fits. Documents with
    no sampled words are dropped.
    """
    size = F.col("size")
    taken = F.col("taken")
    epoch = F.col("epoch")
    segments = F.split("text", r"(?<=\S)(?=\s)")
    truncated_text = F.array_join(
        F.slice(segments, 1, F.col("n_words").cast("int")), ""
    )
    return (
        plan_mix(docs, weights, total, max_epochs, seed)
        .where(taken > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int")))
        )
        .withColumn("n_words", F.least(size, taken - (epoch - 1) * size))
        .withColumn(
            "text",
            F.when(F.col("n_words") < size, truncated_text).otherwise(F.col("text")),
        )
    )


def _compute_budgets(
    sizes_by_hash: DataFrame,
    weights: DataFrame,
    total: float | None,
    max_epochs: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a partial-epoch remainder (``rest``)."""
    weight = F.col("weight")
    source_size = F.col("source_size")
    weights = weights.where(weight > 0).groupBy(F.struct("source").alias("key"))
    sources = checkpoint(
        sizes_by_hash.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.agg(F.sum(weight).cast("double").alias("weight")), "key", "left")
        .withColumn("most", F.when(weight > 0, max_epochs * source_size).otherwise(0))
    )
    corpus_size, total_capacity = sources.select(
        F.sum(source_size), F.sum("most")
    ).first()

    # Water-filling: sources reach their caps in order of cap per unit weight. Assuming all sources before
    # a given one are capped yields a budget per unit weight for the rest; the largest such value is correct.
    order = [F.desc(F.col("most") / weight), "key"]
    uncapped_totals = with_running_totals(
        sources.where(weight > 0),
        [],
        order,
        checkpoint,
        open_weight=weight,
        open_most=F.col("most"),
    )
    remaining = F.lit(corpus_size if total is None else total) - (
        F.lit(total_capacity) - F.col("open_most")
    )
    budget_per_weight = uncapped_totals.select(
        F.max(remaining / F.col("open_weight"))
    ).first()[0]

    budget = F.round("target").cast("long")
    divisor = F.greatest(source_size, F.lit(1))
    return sources.withColumn(
        "target", F.least(F.col("most").cast("double"), weight * budget_per_weight)
    ).select(
        "key",
        "source_size",
        "target",
        F.call_function("div", budget, divisor).alias("epochs"),
        (budget % divisor).alias("rest"),
    )


def _find_cutoffs(
    sizes_by_hash: DataFrame, budgets: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Find the hash (``draw``) where each source's partial epoch ends, and the ``part`` sampled per row there."""
    running_totals = with_running_totals(
        sizes_by_hash, ["key"], ["draw"], checkpoint, through=F.col("size")
    )
    remaining = F.col("rest") - (F.col("through") - F.col("size"))
    return (
        running_totals.join(budgets.select("key", "rest"), "key")
        .where(remaining.between(1, F.col("size")))
        .select(
            "key",
            "draw",
            F.call_function("div", remaining, F.col("copies")).alias("part"),
        )
    )
