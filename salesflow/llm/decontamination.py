"""Detect and remove benchmark contamination in training data.

Benchmark word n-grams are broadcast as a hash index. Every document n-gram is looked up in the index, and
each candidate is verified word by word, so hash collisions cause no false positives. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    TokenizedTexts,
    offsets_from_counts,
    map_text_batches,
    concat_ranges,
    make_struct_array,
    window_hashes,
)
from salesflow.llm.columns import (
    NORMALIZED_WORD_PATTERN,
    or_empty,
    unique_column_name,
    with_struct_fields,
)
from salesflow.operators.running import with_running_totals
from salesflow.session import configure_session
from salesflow.sources.folders import materialize, scratch

NGRAM_SIZE = 13
MIN_PERCENT = 5
SHARD_BYTES = 16 << 20

_SPANS_TYPE = "ARRAY<STRUCT<first_word: LONG, n_words: LONG, start: LONG, end: LONG>>"


class _NgramIndex(NamedTuple):
    """Distinct n-grams sorted by hash, stored as slices of ``words`` with the IDs of the items containing each."""

    filter: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: list[int]
    words: pa.Array
    item_ids: pa.LargeListArray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of ``item_id`` and ``text`` rows.

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores ASCII case and punctuation. ``n_hit`` counts how many of a document's ``n_words`` are covered by a
    match. The document is ``contaminated`` if that count is nonzero and at least ``min_percent`` of its words.
    ``spans`` lists the runs of matched words, with ``start`` and ``end`` as zero-based character offsets.
    ``item_ids`` lists the matching items, sorted and deduplicated. Items with no words are ignored, and items
    with a null ID still match but are not listed.

    The benchmark is broadcast in shards of about ``shard_bytes``, with one pass over the documents per shard.
    """
    annotated_df, matches_col = _annotate_matches(
        docs_df, benchmark_df, ngram_size, shard_bytes
    )
    return with_struct_fields(
        annotated_df, _with_contamination_flag(matches_col, min_percent)
    ).drop(matches_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    annotated_df, matches_col = _annotate_matches(
        docs_df, benchmark_df, ngram_size, SHARD_BYTES
    )
    return annotated_df.where(
        ~_with_contamination_flag(matches_col, min_percent)["contaminated"]
    ).drop(matches_col)


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Replace each span reported by ``find_contamination`` with a newline, keeping all documents."""
    annotated_df, matches_col = _annotate_matches(
        docs_df, benchmark_df, ngram_size, SHARD_BYTES
    )
    spans = F.col(matches_col)["spans"]
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"].cast("array<int>"), 0),
        F.array_append(spans["start"].cast("array<int>"), F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start),
    )
    clean_text = F.when(
        F.size(spans) > 0, F.array_join(clean_segments, "\n")
    ).otherwise(F.col("text"))
    return annotated_df.withColumn("text", clean_text).drop(matches_col)


def _with_contamination_flag(matches_col: str, min_percent: int) -> Column:
    matches = F.col(matches_col)
    is_contaminated = (matches["n_hit"] > 0) & (
        100 * matches["n_hit"] >= min_percent * matches["n_words"]
    )
    return matches.withField("contaminated", is_contaminated)


def _annotate_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, n: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of n-gram match results and return the DataFrame with that column's name."""
    spark = configure_session(docs_df.sparkSession)
    matches_col = unique_column_name(docs_df, "found")
    ids_type = f"ARRAY<{benchmark_df.schema['item_id'].dataType.simpleString()}>"
    no_matches = F.struct(
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.array().cast(ids_type).alias("item_ids"),
    )
    df = docs_df.withColumn(matches_col, no_matches)
    matches = F.col(matches_col)
    scan_col = unique_column_name(docs_df, "fresh")
    for shard_number, items in enumerate(_shard_benchmark(benchmark_df, shard_bytes)):
        # Materialize between passes so that each task holds only one shard in memory at a time.
        df = materialize(df) if shard_number else df
        scan = partial(
            _scan_batch,
            spark.sparkContext.broadcast(tuple(_build_ngram_index(items, n))),
        )
        schema = f"n_words LONG, n_hit LONG, spans {_SPANS_TYPE}, item_ids {ids_type}"
        df = df.withColumn(
            scan_col,
            F.explode(F.array(map_text_batches(scan, schema, spans=matches["spans"]))),
        )
        merged_ids = F.array_sort(
            F.array_compact(
                F.array_union(matches["item_ids"], F.col(scan_col)["item_ids"])
            )
        )
        df = df.withColumn(
            matches_col, F.col(scan_col).withField("item_ids", merged_ids)
        ).drop(scan_col)
    return df, matches_col


def _shard_benchmark(benchmark_df: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more shards, each exceeding ``shard_bytes`` by at most one item."""
    item_bytes = F.octet_length(or_empty("text")) + 1
    with scratch(benchmark_df.sparkSession) as checkpoint:
        items_df = benchmark_df.select("item_id", "text").distinct()
        items_df = with_running_totals(
            items_df,
            [],
            [F.xxhash64("item_id", "text")],
            checkpoint,
            through=item_bytes,
        )
        items_df = checkpoint(
            items_df.withColumn("shard", F.floor(F.col("through") / shard_bytes))
        )
        for shard in sorted(items_df.select(F.collect_set("shard")).first()[0]) or [0]:
            yield items_df.where(F.col("shard") == shard).toArrow()


def _build_ngram_index(items: pa.Table, ngram_size: int) -> _NgramIndex:
    words = TokenizedTexts(items["text"].combine_chunks(), NORMALIZED_WORD_PATTERN)
    word_bytes = words.spellings(np.arange(len(words.starts)))
    word_hashes = words.hashes()
    item_ngram_sizes = np.minimum(words.counts, ngram_size)
    ngram_counts = np.where(words.counts > 0, words.counts - item_ngram_sizes + 1, 0)
    starts, lengths = concat_ranges(words.bounds[:-1], ngram_counts), np.repeat(
        item_ngram_sizes, ngram_counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    distinct_lengths = np.unique(lengths).tolist()
    for length in distinct_lengths:
        hashes[lengths == length] = window_hashes(word_hashes, length)[
            starts[lengths == length]
        ]
    order = np.argsort(hashes)
    hashes, starts, lengths = hashes[order], starts[order], lengths[order]

    candidates = 1 + np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1])
    )
    current, previous = (
        word_bytes.take(concat_ranges(starts[i], lengths[i]))
        for i in (candidates, candidates - 1)
    )
    unique_idx = np.delete(
        np.arange(len(hashes)),
        candidates[_equal_runs(current, previous, lengths[candidates])],
    )
    source_item_ids = items["item_id"].combine_chunks().take(words.text_of(starts))
    item_ids = pa.LargeListArray.from_arrays(
        np.append(unique_idx, len(hashes)), source_item_ids
    )

    bitmap = np.zeros(1 << max(20, len(unique_idx).bit_length() + 3), bool)
    bitmap[_bitmap_slots(hashes, bitmap)] = True
    return _NgramIndex(
        bitmap,
        hashes[unique_idx],
        starts[unique_idx],
        lengths[unique_idx],
        distinct_lengths,
        word_bytes,
        item_ids,
    )


def _bitmap_slots(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(bitmap).bit_length())).view(np.int64)


def _equal_runs(left: pa.Array, right: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Compare two word arrays in consecutive runs of ``lengths`` and return a mask of the equal runs."""
    cumulative_mismatches = offsets_from_counts(
        pc.not_equal(left, right).to_numpy(zero_copy_only=False)
    )
    return np.diff(cumulative_mismatches[offsets_from_counts(lengths)]) == 0


def _find_occurrences(
    index: _NgramIndex, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and n-gram ID of each verified match."""
    word_hashes = words.hashes()
    match_starts = [np.zeros(0, np.int64)]
    ngram_ids = [np.zeros(0, np.int64)]
    for length in index.distinct_lengths:
        hashes = window_hashes(word_hashes, length)
        starts = np.flatnonzero(index.filter[_bitmap_slots(hashes, index.filter)])
        starts = starts[words.text_of(starts) == words.text_of(starts + length - 1)]
        low, high = (
            np.searchsorted(index.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, candidates = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        match_starts.append(starts[index.lengths[candidates] == length])
        ngram_ids.append(candidates[index.lengths[candidates] == length])
    match_starts = np.concatenate(match_starts)
    ngram_ids = np.concatenate(ngram_ids)
    lengths = index.lengths[ngram_ids]
    expected = index.words.take(concat_ranges(index.starts[ngram_ids], lengths))
    is_match = _equal_runs(
        words.spellings(concat_ranges(match_starts, lengths)), expected, lengths
    )
    return match_starts[is_match], ngram_ids[is_match]


def _scan_batch(shard: Broadcast, batch: pa.RecordBatch) -> pa.Array:
    index = _NgramIndex(*shard.value)
    words = TokenizedTexts(batch["text"], NORMALIZED_WORD_PATTERN)
    match_starts, ngram_ids = _find_occurrences(index, words)
    is_hit = np.zeros(len(words.starts), bool)
    is_hit[concat_ranges(match_starts, index.lengths[ngram_ids])] = True
    first_words, n_words, *_ = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    offsets = np.repeat(words.bounds[:-1], batch["spans"].value_lengths().to_numpy())
    is_hit[concat_ranges(offsets + first_words, n_words)] = True

    text_ids, ngram_ids = np.unique([words.text_of(match_starts), ngram_ids], axis=1)
    item_ids = index.item_ids.take(ngram_ids)
    id_offsets = item_ids.offsets.take(
        np.searchsorted(text_ids, np.arange(len(batch) + 1))
    )
    hit_indices = np.flatnonzero(is_hit)
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.diff(np.searchsorted(hit_indices, words.bounds)),
        spans=_build_hit_spans(words, hit_indices),
        item_ids=pa.ListArray.from_arrays(id_offsets.cast(pa.int32()), item_ids.values),
    )


def _build_hit_spans(words: TokenizedTexts, hit_indices: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into a list of spans for each text."""
    text_ids = words.text_of(hit_indices)
    starts = np.flatnonzero(np.diff(hit_indices + text_ids, prepend=-2) > 1)
    first_words = hit_indices[starts]
    counts = np.diff(starts, append=len(hit_indices))
    text_ids = text_ids[starts]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_char_starts = to_char_offsets(words.text_starts[text_ids])
    spans = make_struct_array(
        first_word=first_words - words.bounds[text_ids],
        n_words=counts,
        start=to_char_offsets(words.starts[first_words]) - text_char_starts,
        end=to_char_offsets(words.ends[first_words + counts - 1]) - text_char_starts,
    )
    offsets = np.searchsorted(text_ids, np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
