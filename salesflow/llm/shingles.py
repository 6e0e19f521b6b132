"""Hashed word shingles and a prefix filter that prunes texts with no possible near-duplicate."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    TokenizedTexts,
    offsets_from_counts,
    map_text_batches,
    run_start_mask,
    mix64,
    slice_batches,
    make_struct_array,
    unique_counts,
    window_hashes,
)
from salesflow.llm.columns import WHITESPACE_WORD_PATTERN

# A longer prefix makes the filter more selective but shuffles more data. Final results are unaffected.
_MARGIN_PERCENT = 10
_POSTINGS_PER_BUCKET = 500_000


def shingle_set(length: int) -> Column:
    """Return a text's distinct 64-bit shingle hashes. A text under ``length`` words is one shingle."""
    return map_text_batches(partial(_build_shingle_sets, length), "ARRAY<LONG>")


def shingle_prefix(length: int, percent: int) -> Column:
    """Return a struct of the set's ``size`` and ``prefix`` (smallest hashes) for ``find_candidate_texts``."""
    return map_text_batches(
        partial(_build_prefixes, length, percent), "size LONG, prefix BINARY"
    )


def find_candidate_texts(texts: DataFrame) -> DataFrame:
    """Return the ids of texts that may have a near-duplicate.

    ``texts`` must be materialized and have the columns ``text_id``, ``size`` and ``prefix``.

    The prefixes of similar sets exceed the set difference by a margin, so they overlap by at least
    that margin. Most texts overlap less with all other texts combined and can skip comparison.
    """
    total_shingles = texts.select(F.sum("size")).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * num_partitions, total_shingles // _POSTINGS_PER_BUCKET)
    texts_with_owner = texts.withColumn("owner", F.xxhash64("text_id"))
    shared_counts = (
        texts_with_owner.select("owner", "prefix")
        .mapInArrow(
            partial(_partition_postings, buckets), "bucket LONG, postings BINARY"
        )
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _count_shared(bucket), "owner LONG, shared LONG")
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )
    text_sizes = texts_with_owner.select("owner", "text_id", "size").distinct()
    has_min_overlap = 100 * F.col("shared") >= _MARGIN_PERCENT * F.col("size")
    return (
        text_sizes.join(shared_counts, "owner").where(has_min_overlap).select("text_id")
    )


def _hash_shingles(length: int, texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_WORD_PATTERN)
    padded, offsets = words.padded_hashes(length - 1)
    windows = window_hashes(padded, length)
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(windows[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


def _build_shingle_sets(length: int, batch: pa.RecordBatch) -> pa.Array:
    sets = _hash_shingles(length, batch["text"])
    offsets = offsets_from_counts([len(hashes) for hashes in sets]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _build_prefixes(length: int, percent: int, batch: pa.RecordBatch) -> pa.Array:
    sets = _hash_shingles(length, batch["text"])
    sizes = np.array([len(hashes) for hashes in sets])
    ends = sizes - sizes * (percent - _MARGIN_PERCENT) // 100
    return make_struct_array(
        size=sizes,
        prefix=pa.array([hashes[:end].tobytes() for hashes, end in zip(sets, ends)]),
    )


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that occur more than once in a sorted array."""
    run_starts = run_start_mask(sorted_values)
    return ~(run_starts & np.roll(run_starts, -1))


def _partition_postings(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition ``(shingle, owner)`` postings into buckets, packed as binary.

    A shingle shared by several texts in a slice is sent to its own bucket once, and all its postings
    are sent to another under a salted hash. This limits skew: however common a shingle is, its own
    bucket receives at most one posting for it per slice.
    """
    for batch in slice_batches(batches, "prefix", max_bytes=4 << 20, max_rows=100_000):
        owners, row_indices = np.unique(
            batch["owner"].to_numpy().view(np.uint64), return_index=True
        )
        prefixes = batch["prefix"].take(row_indices).to_pylist()
        shingles = np.frombuffer(b"".join(prefixes), np.uint64)
        postings = np.column_stack(
            [shingles, np.repeat(owners, [len(prefix) // 8 for prefix in prefixes])]
        )
        postings = postings.take(np.argsort(shingles), axis=0)
        salted = postings[_duplicate_mask(postings[:, 0])]
        salted[:, 0] = mix64(salted[:, 0] ^ owners.sum())
        postings = np.concatenate(
            [postings.compress(run_start_mask(postings[:, 0]), axis=0), salted]
        )

        bucket_ids = (postings[:, 0] % buckets).astype(np.int64)
        non_empty_buckets, counts = unique_counts(bucket_ids)
        parts = np.split(
            postings.take(np.argsort(bucket_ids), axis=0),
            offsets_from_counts(counts)[1:],
        )[:-1]
        packed = pa.array([part.tobytes() for part in parts], pa.binary())
        yield pa.record_batch({"bucket": non_empty_buckets, "postings": packed})


def _count_shared(bucket: pa.Table) -> pa.Table:
    """Count, per owner, the shingles in a bucket that are shared with another owner."""
    postings = np.frombuffer(
        b"".join(bucket["postings"].to_pylist()), np.int64
    ).reshape(-1, 2)
    postings = postings.take(np.argsort(postings[:, 0]), axis=0)
    shingles, owners = postings[_duplicate_mask(postings[:, 0])].T
    order = np.lexsort((owners, shingles))
    unique_indices = order[
        run_start_mask(shingles[order]) | run_start_mask(owners[order])
    ]
    owners, counts = unique_counts(
        owners[unique_indices][_duplicate_mask(shingles[unique_indices])]
    )
    return pa.table({"owner": owners, "shared": counts})
