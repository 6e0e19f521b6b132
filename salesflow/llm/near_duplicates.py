"""Group near-duplicates with an exact Jaccard similarity join on word shingles, using prefix trees.

1. Identical texts are deduplicated, and a prefilter drops texts that overlap too little with all others.
2. Shingles that occur in exactly the same texts are merged into one weighted symbol. Each set's symbols
   are sorted by ascending frequency.
3. The sets are partitioned into blocks of bounded size, each indexed by one prefix tree. A set probes
   the trees of the blocks that contain one of its prefix symbols.
4. Sets first probe only their own block and the block with the most entries for each symbol. This already
   connects large groups, whose members need not be compared again. The remaining probes follow.
5. When links are counted, no probe can be skipped. Each tile sums link counts per set without emitting pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from salesflow.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    or_empty,
    unique_column_name,
    with_struct_fields,
)
from salesflow.llm.prefix_tree import count_similar_sets, link_similar_sets
from salesflow.llm.shingles import shingle_prefix, shingle_set, find_candidate_texts
from salesflow.operators.components import connected_components
from salesflow.operators.groups import union_all, with_group_values
from salesflow.operators.running import with_running_totals
from salesflow.session import configure_session
from salesflow.sources.folders import Materializer, materialize, scratch

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BLOCK_SYMBOLS = 1 << 16

# Fixed overhead of a set in a task, on top of its symbols, measured in symbols.
_SET_COST = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_symbols: int = BLOCK_SYMBOLS,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size``, dropping other columns.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` (10 to
    100). Words are split on whitespace and compared ignoring ASCII case. A text shorter than a shingle
    counts as one shingle, and a text without words is never linked. ``component_id`` is the smallest id
    in the connected component, null only if all its ids are null. Shingles are compared by 64-bit hash.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including exact
    duplicates. Its cost is quadratic in the number of distinct near-duplicates in a group.
    """
    rows = _assign_groups(docs, shingle_words, min_percent, block_symbols, count_links)
    return rows.withColumn("first", F.col("first.doc_id")).withColumnRenamed(
        "first", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Ties between different texts with that id are broken by digest, and duplicate rows are kept once.
    """
    join_key = unique_column_name(docs, "first")
    groups = _assign_groups(docs, shingle_words, min_percent, BLOCK_SYMBOLS)
    representatives = groups.select(F.col("first").alias(join_key)).distinct()
    keyed = docs.withColumn(join_key, _group_sort_key(F.col("doc_id"), _text_id()))
    return (
        keyed.join(representatives, join_key, "semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _text_id() -> Column:
    """Return a digest of the text. Texts without words use their document id, as they match no other text."""
    has_word = F.col("text").rlike(WHITESPACE_WORD_PATTERN)
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    return F.when(has_word, digest).otherwise(
        or_empty(F.col("doc_id").cast("string")).cast("binary")
    )


def _group_sort_key(doc_id: Column, text_id: Column) -> Column:
    """Return the sort key for rows within a group, with null ids last."""
    order = F.coalesce(doc_id.cast("double"), F.lit(float("inf")))
    return F.struct(
        order.alias("order"), doc_id.alias("doc_id"), text_id.alias("text_id")
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_symbols: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``group_size`` and its group's smallest sort key (``first``)."""
    if not 10 <= min_percent <= 100:
        raise ValueError("min_percent must be from 10 to 100")
    texts = docs.select("doc_id", _text_id().alias("text_id"), "text")
    texts = texts.withColumn("rank", _group_sort_key(F.col("doc_id"), F.col("text_id")))
    with scratch(configure_session(docs.sparkSession)) as checkpoint:
        with scratch(docs.sparkSession) as checkpoint_prefixes:
            prefixed = checkpoint_prefixes(
                with_struct_fields(
                    texts, shingle_prefix(shingle_words, min_percent)
                ).drop("text")
            )
            candidates = checkpoint(find_candidate_texts(prefixed))
            rows = checkpoint(prefixed.drop("prefix"))
        candidate_ranks = (
            rows.groupBy("text_id")
            .agg(F.min("rank").alias("rank"))
            .join(candidates, "text_id", "semi")
        )
        sets = checkpoint(
            texts.join(candidate_ranks.select("rank"), "rank", "semi")
            .dropDuplicates(["rank"])
            .select("rank", shingle_set(shingle_words).alias("shingles"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        blocked = checkpoint(
            _assign_blocks(
                checkpoint(_build_ordered_sets(sets, min_percent)),
                block_symbols,
                checkpoint,
            )
        )
        if count_links:
            text_counts = checkpoint(
                rows.where("size > 0")
                .groupBy("text_id")
                .agg(F.count("*").alias("copies"))
            )
            set_texts = checkpoint(
                sets.select("set_id", "rank.text_id").join(text_counts, "text_id")
            )
            weighted = checkpoint(blocked.join(set_texts.drop("text_id"), "set_id"))
            edges = checkpoint(
                _find_edges_with_counts(
                    weighted, min_percent, block_symbols, checkpoint
                )
            )
            labels = connected_components(edges.select("a", "b"), checkpoint).toDF(
                "set_id", "component"
            )
            rows = checkpoint(
                rows.join(
                    checkpoint(_count_links_by_text(edges, set_texts, text_counts)),
                    "text_id",
                    "left",
                )
            )
        else:
            labels = _find_components(blocked, min_percent, block_symbols, checkpoint)
        linked = labels.join(sets.drop("shingles"), "set_id")
        linked = with_group_values(
            checkpoint(linked), ["component"], "set_id", first=F.min("rank")
        )

        representatives = checkpoint(
            linked.select("rank.text_id", F.col("first.text_id").alias("leader"))
        )
        rows = checkpoint(
            rows.join(representatives, "text_id", "left").withColumn(
                "leader", F.coalesce("leader", "text_id")
            )
        )
        rows = with_group_values(
            rows, ["leader"], "rank", first=F.min("rank"), group_size=F.count("*")
        )
        link_columns = [F.zeroifnull("n_links").alias("n_links")] if count_links else []
        return materialize(
            rows.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                "first",
                "group_size",
                *link_columns,
            )
        )


def _build_ordered_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the sets with enough shared shingles to match, as ``symbols`` sorted by ascending frequency.

    A symbol is identified by its smallest shingle. Each entry has its ``weight`` and the suffix weight
    from that entry to the end of the set (``left``). Shingles unique to one set sort first and are omitted.
    """
    postings = sets.select(
        "set_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    postings = postings.select("set_id", "size", F.explode("shingles").alias("shingle"))
    postings_fingerprint = F.struct(F.min("set_id"), F.bit_xor(F.xxhash64("set_id")))
    symbols = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), postings_fingerprint.alias("holders"))
        .where("frequency > 1")
        .groupBy("frequency", "holders")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )
    suffix_window = Window.partitionBy("set_id", "size").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    return (
        postings.join(symbols.drop("holders").hint("merge"), "shingle")
        .withColumn("left", F.sum("weight").over(suffix_window))
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("frequency", "shingle", "weight", "left"))
            ).alias("symbols"),
            F.min("shingle").alias("min_hash"),
        )
        .where(100 * F.col("symbols")[0]["left"] >= min_percent * F.col("size"))
    )


def _assign_blocks(
    sets: DataFrame, block_symbols: int, checkpoint: Materializer
) -> DataFrame:
    """Add each set's ``cost`` and ``block``. Similar sets tend to share a MinHash, and therefore a block."""
    sets = sets.withColumn("cost", F.size("symbols") + _SET_COST)
    sets = with_running_totals(
        sets, [], ["min_hash", "set_id"], checkpoint, through=F.col("cost")
    )
    block = F.floor((F.col("through") - F.col("cost")) / block_symbols)
    return sets.select("set_id", "size", "symbols", "cost", block.alias("block"))


def _find_components(
    sets: DataFrame, min_percent: int, block_symbols: int, checkpoint: Materializer
) -> DataFrame:
    """Return the ``set_id`` and ``component`` of every set that is similar to another."""
    prefixes = _explode_prefixes(sets, min_percent)
    likely_probes = checkpoint(_likely_probes(prefixes, min_percent))
    labels = connected_components(
        _find_edges(sets, likely_probes, min_percent, block_symbols, checkpoint),
        checkpoint,
    )
    labels = labels.toDF("set_id", "component")
    remaining_probes = checkpoint(
        _cross_component_probes(prefixes, labels, min_percent).join(
            likely_probes, ["set_id", "block"], "anti"
        )
    )
    if remaining_probes.isEmpty():
        return labels
    edges = _find_edges(
        sets, remaining_probes, min_percent, block_symbols, checkpoint
    ).union(labels)
    return connected_components(edges, checkpoint).toDF("set_id", "component")


def _find_edges_with_counts(
    sets: DataFrame, min_percent: int, block_symbols: int, checkpoint: Materializer
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all similar sets, each with the ``n_links`` of ``b`` within one tile."""
    probes = checkpoint(
        _all_probes(_explode_prefixes(sets, min_percent), min_percent, checkpoint)
    )
    tiles = _group_into_tiles(sets, probes, block_symbols, checkpoint)
    return tiles.applyInArrow(
        lambda rows: count_similar_sets(min_percent, rows),
        "a LONG, b LONG, n_links LONG",
    )


def _count_links_by_text(
    edges: DataFrame, set_texts: DataFrame, text_counts: DataFrame
) -> DataFrame:
    """Return the per-row ``n_links`` of each linked ``text_id``, counting both near and exact duplicates."""
    near_links = (
        edges.groupBy(F.col("b").alias("set_id"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(set_texts, "set_id")
    )
    exact_links = text_counts.where("copies > 1").withColumn(
        "n_links", F.col("copies") - 1
    )
    return (
        union_all(near_links, exact_links)
        .groupBy("text_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _explode_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per prefix symbol: any symbol that could be the first shared with a similar set."""
    prefix = F.filter(
        "symbols", lambda symbol: 100 * symbol["left"] >= min_percent * F.col("size")
    )
    return sets.select("set_id", "size", "block", F.inline(prefix))


def _index_prefixes(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Filter to the shorter index prefixes, which suffice when the probing set is at least as large."""
    return prefixes.where(
        (100 + min_percent) * F.col("left") >= 2 * min_percent * F.col("size")
    )


def _likely_probes(prefixes: DataFrame, min_percent: int) -> DataFrame:
    block_counts = (
        _index_prefixes(prefixes, min_percent).groupBy("shingle", "block").count()
    )
    top_blocks = block_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "block"))["block"].alias("block")
    )
    top_block_probes = prefixes.select("set_id", "shingle").join(top_blocks, "shingle")
    return (
        top_block_probes.select("set_id", "block")
        .union(prefixes.select("set_id", "block"))
        .distinct()
    )


def _cross_component_probes(
    prefixes: DataFrame, labels: DataFrame, min_percent: int
) -> DataFrame:
    """Return all ``(set_id, block)`` probes where the set may match a set from another component."""
    prefixes = prefixes.join(labels, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    block_stats = (
        _index_prefixes(prefixes, min_percent)
        .groupBy("shingle", "block")
        .agg(
            sole_component.alias("sole"),
            F.max("left").alias("most_left"),
            F.min("size").alias("least_size"),
        )
    )
    is_candidate = _passes_positional_filter(min_percent)
    # Join once per component first, to avoid pairing each of its sets with each of its blocks.
    candidate_blocks = (
        prefixes.groupBy("shingle", "component")
        .agg(F.max("left").alias("left"), F.min("size").alias("size"))
        .join(block_stats, "shingle")
        .where(is_candidate & ~F.col("sole").eqNullSafe(F.col("component")))
        .select("shingle", "component", "block", "most_left", "least_size")
    )
    probes = prefixes.drop("block").join(candidate_blocks, ["shingle", "component"])
    return (
        probes.where(is_candidate & (F.col("least_size") <= F.col("size")))
        .select("set_id", "block")
        .distinct()
    )


def _all_probes(
    prefixes: DataFrame, min_percent: int, checkpoint: Materializer
) -> DataFrame:
    """Return all ``(set_id, block)`` probes where the set may match a set of equal or smaller size."""
    block_stats = checkpoint(
        _index_prefixes(prefixes, min_percent)
        .groupBy("shingle", "block")
        .agg(F.max("left").alias("most_left"), F.min("size").alias("least_size"))
    )
    probes = prefixes.drop("block").join(block_stats.hint("merge"), "shingle")
    is_candidate = _passes_positional_filter(min_percent) & (
        F.col("least_size") <= F.col("size")
    )
    return probes.where(is_candidate).select("set_id", "block").distinct()


def _passes_positional_filter(min_percent: int) -> Column:
    """Check whether a set can still reach the required overlap with a block's sets, from a shared symbol onward."""
    return (100 + min_percent) * F.least("left", "most_left") >= min_percent * (
        F.col("size") + F.col("least_size")
    )


def _find_edges(
    sets: DataFrame,
    probes: DataFrame,
    min_percent: int,
    block_symbols: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the similar sets found by ``probes``."""
    tiles = _group_into_tiles(sets, probes, block_symbols, checkpoint)
    return tiles.applyInArrow(
        lambda rows: link_similar_sets(min_percent, rows), "a LONG, b LONG"
    )


def _group_into_tiles(
    sets: DataFrame, probes: DataFrame, block_symbols: int, checkpoint: Materializer
) -> GroupedData:
    """Group probe sets with their target blocks, replicating heavily probed blocks across tiles to limit skew."""
    probes = probes.join(sets.select("set_id", "cost"), "set_id")
    probes = with_group_values(probes, ["block"], "set_id", load=F.sum("cost"))
    tile = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("load") / (2 * block_symbols)))
    probes = checkpoint(probes.select("set_id", "block", tile.alias("tile")))
    probe_sets = probes.join(sets.drop("block"), "set_id").withColumn(
        "resident", F.lit(False)
    )
    indexed_sets = (
        probes.select("block", "tile")
        .distinct()
        .join(sets, "block")
        .withColumn("resident", F.lit(True))
    )
    return union_all(probe_sets, indexed_sets).groupBy("block", "tile")
