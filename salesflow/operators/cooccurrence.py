"""Find item pairs that co-occur in at least two baskets, without enumerating all pairs per basket.

Uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). An item's
*top* basket is the largest one containing it. If two baskets contain a pair, the smaller cannot be
either item's top basket. Candidate pairs are therefore generated from non-top baskets only, and
co-occurrences in top baskets are added by a lookup. This prunes items sold only once, as well as a
single outsized basket. Counts remain exact and basket size is not capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.operators.groups import with_group_values
from salesflow.sources.folders import materialize

TILE_ITEMS = 64


def find_frequent_pairs(
    basket_items: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` in two or more baskets, given distinct ``(basket, item)`` rows.

    ``baskets`` counts the baskets containing both items; ``baskets_a`` and ``baskets_b`` are per-item counts.
    """
    top_basket = F.max(F.struct("size", "basket"))
    non_top_entries = materialize(
        with_group_values(basket_items, ["basket"], "item", size=F.count("*"))
        .transform(
            with_group_values,
            ["item"],
            "basket",
            frequency=F.count("*"),
            top=top_basket,
        )
        .where("size > 1 AND basket != top.basket")
        .select("basket", F.struct("item", "frequency", "top").alias("entry"))
    )
    # If the top baskets differ, only the smaller can contain both items: no item is in a basket larger than its top.
    lookup_key = F.when(
        F.col("a.top") < F.col("b.top"), F.struct("a.top.basket", "b.item")
    )
    memberships = non_top_entries.select(
        F.struct("basket", "entry.item").alias("holding"), F.lit(True).alias("is_held")
    )
    cooccurs_in_top = null_as_false(
        (F.col("a.top") == F.col("b.top")) | F.col("is_held")
    )
    return (
        _count_pairs(non_top_entries, tile_items)
        .withColumn("holding", lookup_key.otherwise(F.struct("b.top.basket", "a.item")))
        .join(memberships, "holding", "left")
        .select(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            (F.col("count") + cooccurs_in_top.cast("int")).alias("baskets"),
            F.col("a.frequency").alias("baskets_a"),
            F.col("b.frequency").alias("baskets_b"),
        )
        .where("baskets >= 2")
    )


def _count_pairs(entries: DataFrame, tile_items: int) -> DataFrame:
    """Count item pairs with a self-join, tiling large baskets to spread their pairs across tasks."""
    with_size = with_group_values(entries, ["basket"], "entry.item", size=F.count("*"))
    tiled = with_size.withColumn("tiles", F.ceil(F.col("size") / tile_items))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    item_tile = F.pmod(F.xxhash64("entry.item"), "tiles")
    left = tiled.select("basket", F.col("entry").alias("a"), all_tiles.alias("tile"))
    right = tiled.select("basket", F.col("entry").alias("b"), item_tile.alias("tile"))
    return (
        left.join(right.hint("merge"), ["basket", "tile"])
        .where("a.item < b.item")
        .groupBy("a", "b")
        .count()
    )
