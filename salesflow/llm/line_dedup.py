"""Remove near-duplicate lines using an exact set-similarity join.

Each line is represented as a set of words, sorted by ascending frequency. The join uses the prefix, length
and positional filters of Xiao, Wang, Lin and Yu (WWW 2008), with one change. Posting lists grow with the
corpus even for rare words, so prefixes are joined on *signatures*: pairs of adjacent words in that sort
order. A word present in only one of two sets invalidates at most two signatures, so similar sets share
two signatures in their prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import bind
from salesflow.llm import line_sets, line_sets_numpy
from salesflow.llm.columns import NORMALIZED_WORD_PATTERN, document_key, look_up
from salesflow.operators.groups import union_all
from salesflow.session import configured, configure_session
from salesflow.sources.folders import Materializer, materialize, scratch

# Maximum number of representative lines per hot signature in each round; None uses all lines.
_REPRESENTATIVES_PER_ROUND = (1, 16, None)
_SKETCH_LONGS = 8
_MAX_FREQUENCY_LEVEL = 127
_BROADCAST_BLOCKS = line_sets.BROADCAST_BLOCKS
# The lines table and its shuffle files are on disk at the same time, and the NumPy backend's hashes
# take more space than text in both.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Let AQE use a shuffled hash join, avoiding a sort, when every partition of one side is within this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def dedupe_lines(
    docs: DataFrame,
    min_percent: int = 90,
    table_bits: int = 16,
    use_numpy: bool = False,
) -> DataFrame:
    """Remove near-duplicates of earlier lines from ``text`` and add their line numbers as ``removed_lines``.

    Lines match if the Jaccard similarity of their word sets is at least ``min_percent``, which must be
    70 or more. The default allows about one changed word in twenty. Case and ASCII punctuation are
    ignored, and lines with no words are always kept. Lines are numbered from 0 and ordered by ``doc_id``
    and line number; a line can match an earlier line that is itself removed. Different texts with the same
    ID are ordered by hash, and duplicate rows count as one document. A null text stays null.

    Words are compared by 64-bit hash and counted in ``2 ** table_bits`` slots; the table size affects only
    performance. By default, only built-in Spark functions are used. Set ``use_numpy`` to run the per-word
    steps in NumPy, which gives the same result.
    """
    if not 70 <= min_percent <= 100:
        raise ValueError("min_percent must be from 70 to 100")
    if not 1 <= table_bits <= 20:
        raise ValueError("table_bits must be from 1 to 20")
    backend = line_sets_numpy if use_numpy else line_sets
    texts = docs.select(document_key("text").alias("key"), "text")
    spark = configure_session(docs.sparkSession)
    with scratch(spark) as checkpoint, configured(spark, _HASH_JOIN_CONF):
        with configured(
            spark, _COMPRESSION_CONF if use_numpy else line_sets.PLAIN_ENCODING_CONF
        ):
            lines = checkpoint(backend.distinct_lines(texts))
        levels = _frequency_levels(
            backend.slot_counts(lines, 1 << table_bits), 1 << table_bits
        )
        postings = checkpoint(
            backend.shared_signatures(lines, levels, min_percent, checkpoint)
        )
        duplicates = _find_duplicate_lines(
            lines, backend.word_set(), postings, min_percent, checkpoint
        )
        retained_lines = materialize(_unmatched_line_numbers(lines, duplicates))

    def clean_text(retained: Column) -> Column:
        return bind(
            F.split("text", "\n"),
            lambda doc_lines: _remove_matched_lines(
                doc_lines, F.coalesce(retained["numbers"], F.array())
            ),
        )

    return look_up(
        docs, document_key("text"), retained_lines.hint("shuffle_hash"), clean_text
    )


def has_word(text: Column) -> Column:
    """Return whether the text contains at least one word, as defined for line comparison."""
    return text.rlike(f"[A-Z]|{NORMALIZED_WORD_PATTERN}")


def _remove_matched_lines(lines: Column, unmatched: Column) -> Column:
    """Rebuild ``text`` from lines that are unmatched or have no words; list the other line numbers in ``removed_lines``."""
    line_numbers = F.transform(lines, lambda _, i: i)

    def drop_lines(removed: Column) -> Column:
        text = F.array_join(
            F.transform(F.array_except(line_numbers, removed), lambda i: lines[i]), "\n"
        )
        return F.struct(
            text.alias("text"), F.coalesce(removed, F.array()).alias("removed_lines")
        )

    return bind(
        F.filter(F.array_except(line_numbers, unmatched), lambda i: has_word(lines[i])),
        drop_lines,
    )


def _frequency_levels(counts: DataFrame, n_slots: int) -> list[int]:
    """Quantize each slot's count to a log-scale frequency level."""
    levels = dict(
        counts.select(
            "slot", F.least(F.floor(3 * F.log2("count")), F.lit(_MAX_FREQUENCY_LEVEL))
        ).collect()
    )
    return [levels.get(slot, 0) for slot in range(n_slots)]


def _find_duplicate_lines(
    lines: DataFrame,
    words: Column,
    postings: DataFrame,
    percent: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the ``place`` and ``line_id`` of each line similar to an earlier one. A line may appear more than once."""
    pairs = checkpoint(_find_candidate_pairs(postings.where("NOT crowded"), percent))
    hot_postings = postings.where("crowded")
    paired_ids = pairs.select(F.explode(F.array("line_id", "other_id")), F.lit(False))
    candidate_ids = hot_postings.select("line_id", "crowded").union(paired_ids)
    lines = _prefilter_lines(lines, candidate_ids, checkpoint)
    candidate_ids = candidate_ids.groupBy("line_id").agg(
        F.bool_or("crowded").alias("crowded")
    )
    word_sets = checkpoint(
        lines.join(candidate_ids.hint("shuffle_hash"), "line_id")
        .withColumn("words", words)
        .drop("line")
    )
    hot_matches = _match_hot_signatures(
        hot_postings, checkpoint(word_sets.where("crowded")), percent, checkpoint
    )
    return union_all(_verify_pairs(pairs, word_sets, percent), *hot_matches)


def _prefilter_lines(
    lines: DataFrame, candidate_ids: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return a superset of the candidate lines. ``line_id`` is dense, so a bitmap can drop the rest before the shuffle."""
    return line_sets.filter_by_bitmap(
        lines, candidate_ids, F.col("line_id"), _BROADCAST_BLOCKS, checkpoint
    )


def _unmatched_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the unmatched line ``numbers`` per ``key``. They are shuffled as bitmasks, where any match clears a line's bit."""
    line_number = F.col("place.number")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), line_number % 64)
    unmatched_mask = F.bit_or(bit).bitwiseXOR(
        F.bit_or(F.when(F.col("matched"), bit).otherwise(0))
    )
    line_range = F.sequence(F.col("start"), F.col("last"))
    return (
        union_all(
            lines.select("place"),
            duplicates.select("place", F.lit(True).alias("matched")),
        )
        .groupBy(
            "place.key.id",
            "place.key.digest",
            (line_number - line_number % 64).alias("start"),
        )
        .agg(unmatched_mask.alias("bits"), F.max(line_number).alias("last"))
        .groupBy(F.struct("id", "digest").alias("key"))
        .agg(
            F.flatten(
                F.collect_list(
                    F.filter(line_range, lambda n: F.bit_get("bits", n % 64) == 1)
                )
            ).alias("numbers")
        )
    )


def _find_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return line pairs with two shared signatures (one for single-word lines) that pass the pair filters."""
    return (
        postings.alias("line")
        .join(postings.alias("other"), "signature")
        .where(
            (F.col("other.line_id") < F.col("line.line_id"))
            & _passes_pair_filters(percent)
        )
        .groupBy("line.line_id", "line.size", F.col("other.line_id").alias("other_id"))
        .count()
        .where("count >= least(size, 2)")
        .select("line_id", "other_id")
    )


def _match_hot_signatures(
    hot_postings: DataFrame,
    word_sets: DataFrame,
    percent: int,
    checkpoint: Materializer,
) -> list[DataFrame]:
    """Find lines similar to an earlier line with the same hot signature.

    One match is enough to mark a duplicate, so lines are first compared with a few early representatives
    of each signature. This resolves large near-duplicate clusters without an all-pairs comparison. Only
    the lines still unmatched are compared with the full posting list.
    """
    line_sketches = _build_sketches(word_sets).join(
        word_sets.select("line_id", "place"), "line_id"
    )
    postings = checkpoint(hot_postings.drop("crowded").join(line_sketches, "line_id"))
    sizes = _pair_columns("size")
    sketches = (_pair_columns(f"sketch_{i}") for i in range(_SKETCH_LONGS))
    hamming_distance = sum(
        F.bit_count(left.bitwiseXOR(right)) for left, right in sketches
    )
    is_candidate = _meets_jaccard_threshold(
        F.shiftright(sum(sizes) - hamming_distance, 1), *sizes, percent
    ) & _passes_pair_filters(percent)

    unmatched, matches = postings, []
    for n_representatives in _REPRESENTATIVES_PER_ROUND:
        representatives = (
            _earliest_per_bucket(postings, n_representatives)
            if n_representatives
            else postings
        )
        pairs = (
            unmatched.alias("line")
            .join(representatives.alias("other"), "signature")
            .where(is_candidate & (F.col("other.place") < F.col("line.place")))
            .select("line.line_id", F.col("other.line_id").alias("other_id"))
        )
        matches.append(checkpoint(_verify_pairs(pairs.distinct(), word_sets, percent)))
        unmatched = postings.join(
            union_all(*matches).select("line_id"), "line_id", "anti"
        )
    return matches


def _earliest_per_bucket(postings: DataFrame, n_buckets: int) -> DataFrame:
    """Hash each signature's postings into buckets and return the posting with the lowest ``place`` in each."""
    other_columns = (
        name for name in postings.columns if name not in ("signature", "place")
    )
    by_bucket = postings.groupBy("signature", F.pmod(F.hash("place"), F.lit(n_buckets)))
    return by_bucket.agg(
        F.min(F.struct("place", *other_columns)).alias("first")
    ).select("signature", "first.*")


def _build_sketches(word_sets: DataFrame) -> DataFrame:
    """Build an XOR sketch of each set, in which every word flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    word = F.col("word")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int")
    )
    long_index = F.shiftrightunsigned(word, 6) % _SKETCH_LONGS
    longs = (
        F.bit_xor(F.when(long_index == i, bit).otherwise(0))
        for i in range(_SKETCH_LONGS)
    )
    words = word_sets.select("line_id", F.explode("words").alias("word"))
    return words.groupBy("line_id").agg(
        *(bits.alias(f"sketch_{i}") for i, bits in enumerate(longs))
    )


def _pair_columns(name: str) -> tuple[Column, Column]:
    """Return the named column from the ``line`` and ``other`` sides of a join."""
    return F.col(f"line.{name}"), F.col(f"other.{name}")


def _passes_pair_filters(percent: int) -> Column:
    """Check the length and positional filters, assuming this is the pair's first or second shared signature."""
    sizes = _pair_columns("size")
    positions = _pair_columns("at")
    # With at most one exception, every earlier shared word is followed by a word present in only one set.
    max_prefix_overlap = F.least(*positions, F.floor((sum(positions) + 1) / 3))
    max_suffix_overlap = F.least(
        *(size - position for size, position in zip(sizes, positions))
    )
    return _meets_jaccard_threshold(
        F.least(*sizes), *sizes, percent
    ) & _meets_jaccard_threshold(
        max_prefix_overlap + max_suffix_overlap, *sizes, percent
    )


def _verify_pairs(pairs: DataFrame, word_sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``place`` and ``line_id`` of the later line in each pair that meets the Jaccard threshold."""
    word_sets = word_sets.select(
        "line_id", F.struct("place", "line_id").alias("name"), "words"
    )
    overlap = F.size(F.array_intersect("words", "other_words"))
    return (
        pairs.join(word_sets.toDF("other_id", "other_name", "other_words"), "other_id")
        .join(word_sets, "line_id")
        .where(
            _meets_jaccard_threshold(
                overlap, F.size("words"), F.size("other_words"), percent
            )
        )
        .select(F.greatest("name", "other_name").alias("later"))
        .select("later.*")
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )
