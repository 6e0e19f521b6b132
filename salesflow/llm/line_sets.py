"""Per-word steps of line deduplication, implemented with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.columns import SEPARATORS, split_lines
from salesflow.session import configured
from salesflow.sources.folders import Materializer

# Signatures shared by up to this many lines are self-joined directly. The rest are hot (flagged ``crowded``).
HOT_SIGNATURE_THRESHOLD = 8
# Longs per bitmap block, and the maximum number of blocks to broadcast (about 60 MB).
_BLOCK_LONGS, BROADCAST_BLOCKS = 8, 500_000
# Bitmap bits per shared signature, giving a false positive rate of about 1 in 8.
_BITS_PER_SIGNATURE = 8
_LEVEL_BITS = 8

# Parquet dictionary encoding costs a lookup per word hash, and rare words quickly overflow the dictionary.
PLAIN_ENCODING_CONF = {"parquet.enable.dictionary": "false"}
_OTHER_SEPARATORS = SEPARATORS.replace(r"\x0A", "").replace(r"\x20", "")


def distinct_lines(texts: DataFrame) -> DataFrame:
    """Deduplicate lines with ``get_first_occurrences`` and replace each ``line`` with its distinct word hashes."""
    lines = get_first_occurrences(
        texts.select("key", F.posexplode(split_lines("text")).alias("number", "line"))
    )
    normalized = F.regexp_replace(F.lower("line"), f"[{_OTHER_SEPARATORS}] ?", " ")
    hashes = F.transform(F.split(normalized, " "), lambda word: F.xxhash64(word))
    # Expressions inside transform() are interpreted, so deduplicate outside it to benefit from codegen.
    return lines.withColumn(
        "line", F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    )


def get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each line by ``place``, a struct of ``key`` and ``number``, and assign a ``line_id``."""
    return (
        lines.groupBy(F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))
        .agg(
            F.min(F.struct(F.struct("key", "number").alias("place"), "line")).alias(
                "first"
            )
        )
        .select(F.monotonically_increasing_id().alias("line_id"), "first.*")
    )


def word_set() -> Column:
    """Return the distinct word hashes of a ``line`` produced by ``distinct_lines``."""
    return F.col("line")


def slot_counts(lines: DataFrame, n_slots: int) -> DataFrame:
    """Return the word ``count`` for each hash ``slot``. ``n_slots`` must be a power of two."""
    words = lines.select(F.explode("line").alias("word"))
    return words.groupBy(_slot(F.col("word"), n_slots).alias("slot")).count()


def shared_signatures(
    lines: DataFrame, levels: list[int], percent: int, checkpoint: Materializer
) -> DataFrame:
    """Return the postings (``line_id``, ``size``, ``at``) of each ``signature`` found in multiple prefixes.

    Hot signatures are flagged ``crowded``. Words are sorted by their slot's frequency level, then by hash.
    """
    size = F.size("line")
    # Each word unique to this set invalidates two of its signatures. Any remaining slack may allow one
    # word unique to the other set.
    slack = size.cast("long") * (100 - percent)
    max_invalidated = 2 * F.floor(slack / 100) + F.floor(slack % 100 / percent)
    prefix_length = F.least(max_invalidated.cast("int") + 2, size)
    prefix = F.slice(_tokens_by_rarity(levels), 1, prefix_length + 1)
    prefixes = lines.select(
        "line_id",
        size.alias("size"),
        prefix_length.alias("length"),
        prefix.alias("prefix"),
    )
    with configured(lines.sparkSession, PLAIN_ENCODING_CONF):
        prefixes = checkpoint(prefixes)
    signature = F.xxhash64("token", F.get("prefix", F.col("at") + 1))
    postings = (
        prefixes.select("*", F.posexplode("prefix").alias("at", "token"))
        .where(F.col("at") < F.col("length"))
        .select("line_id", "size", "at", signature.alias("signature"))
    )
    counts = postings.groupBy("signature").count().where("count > 1")
    shared = checkpoint(
        counts.select(
            "signature", (F.col("count") > HOT_SIGNATURE_THRESHOLD).alias("crowded")
        )
    )
    return _prefilter_postings(postings, shared, checkpoint).join(
        shared.hint("shuffle_hash"), "signature"
    )


def filter_by_bitmap(
    df: DataFrame,
    keys_df: DataFrame,
    number: Column,
    max_blocks: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on the non-negative key ``number``, using a broadcast bitmap.

    Return ``df`` unfiltered if the bitmap exceeds ``max_blocks``.
    """
    block = F.call_function("div", number, F.lit(64 * _BLOCK_LONGS))
    long_index = (F.shiftright(number, 6) % _BLOCK_LONGS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (number % 64).cast("int"))
    longs = (
        F.bit_or(F.when(long_index == i, bit).otherwise(0)) for i in range(_BLOCK_LONGS)
    )
    bitmap = checkpoint(
        keys_df.groupBy(block.alias("block")).agg(F.array(*longs).alias("bits"))
    )
    if bitmap.count() > max_blocks:
        return df
    in_bitmap = (block == F.col("block")) & (
        F.get("bits", long_index).bitwiseAND(bit) != 0
    )
    return df.join(F.broadcast(bitmap), in_bitmap, "semi")


def _prefilter_postings(
    postings: DataFrame, shared: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return a superset of the postings with a shared ``signature``.

    Most signatures occur in only one line, so this avoids shuffling most postings.
    """
    n_bits = min(
        _BITS_PER_SIGNATURE * shared.count() + 1, 64 * _BLOCK_LONGS * BROADCAST_BLOCKS
    )
    return filter_by_bitmap(
        postings,
        shared,
        F.pmod("signature", F.lit(n_bits)),
        BROADCAST_BLOCKS,
        checkpoint,
    )


def _slot(word_hash: Column, n_slots: int) -> Column:
    return F.shiftrightunsigned(word_hash, 65 - n_slots.bit_length()).cast("int")


def _tokens_by_rarity(levels: list[int]) -> Column:
    """Encode ``word_set`` as sorted tokens, each packing a word's frequency level and the high bits of its hash.

    Token collisions can only add candidates, which are later verified against the full hashes.
    """
    # Spark includes the lookup table in every plan description and retains them, so keep the literal compact.
    level_lookup = F.split(F.lit(",".join(map(str, levels))), ",").cast("array<long>")

    def encode_token(word_hash: Column) -> Column:
        level = F.shiftleft(
            F.get(level_lookup, _slot(word_hash, len(levels))), 64 - _LEVEL_BITS
        )
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(
            level.bitwiseOR(F.shiftrightunsigned(word_hash, _LEVEL_BITS)), F.lit(0)
        )

    return F.sort_array(F.transform(word_set(), encode_token))
