"""NumPy implementation of the ``line_sets`` steps. Here ``line`` holds the distinct word hashes packed as binary."""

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
    extend_hash,
    concat_ranges,
    run_start_mask,
    mix64,
    slice_batches,
    unique_counts,
)
from salesflow.llm.columns import NORMALIZED_WORD_PATTERN
from salesflow.llm.line_sets import HOT_SIGNATURE_THRESHOLD, get_first_occurrences
from salesflow.sources.folders import Materializer

_LINES_PER_BUCKET = 20_000
_POSTING_COLUMNS = ("signature", "line_id", "size", "at")
# A token packs a frequency level and the high bits of a hash. The bits above it hold the line's index in its batch.
_TOKEN_BITS, _LEVEL_BITS = 47, 7


def distinct_lines(texts: DataFrame) -> DataFrame:
    """Pack each line's word hashes into ``line`` and deduplicate with ``get_first_occurrences``. Skip lines with no words."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, number INT, line BINARY"
    )
    return get_first_occurrences(
        texts.select("key", F.lower("text").alias("text")).mapInArrow(
            _tokenize_lines, schema
        )
    )


def word_set() -> Column:
    """Return the distinct word hashes of a ``line`` produced by ``distinct_lines``."""

    def unpack_hashes(lines: pa.Array) -> pa.Array:
        hashes, sizes = _unpack_arrays(lines)
        return pa.ListArray.from_arrays(
            offsets_from_counts(sizes).astype(np.int32), hashes.view(np.int64)
        )

    return F.arrow_udf(unpack_hashes, "ARRAY<LONG>")("line")


def slot_counts(lines: DataFrame, n_slots: int) -> DataFrame:
    """Return the word ``count`` for each hash ``slot``. ``n_slots`` must be a power of two."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_arrays(batch["line"])[0].view(np.int64) & (n_slots - 1),
                minlength=n_slots,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = lines.select("line").mapInArrow(
        count_words, "slot LONG, count LONG"
    )
    return partial_counts.groupBy("slot").agg(F.sum("count").alias("count"))


def shared_signatures(
    lines: DataFrame, levels: list[int], percent: int, checkpoint: Materializer
) -> DataFrame:
    """Return the postings (``line_id``, ``size``, ``at``) of each ``signature`` found in multiple prefixes.

    Hot signatures are flagged ``crowded``.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assign_buckets = partial(
        _partition_postings,
        np.array(levels, np.uint64),
        percent,
        max(4 * n_partitions, lines.count() // _LINES_PER_BUCKET),
    )
    buckets = (
        lines.select("line_id", "line")
        .mapInArrow(assign_buckets, "bucket LONG, postings BINARY")
        .groupBy("bucket")
    )
    return buckets.applyInArrow(
        lambda bucket: _find_shared_signatures(bucket),
        f"{' LONG, '.join(_POSTING_COLUMNS)} LONG, crowded BOOLEAN",
    )


def _pack_arrays(numbers: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (8 * offsets_from_counts(counts)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
    )


def _unpack_arrays(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = packed.to_pylist()
    return (
        np.frombuffer(b"".join(values), np.uint64),
        np.fromiter(map(len, values), np.int64) // 8,
    )


def _run_lengths(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(
        np.flatnonzero(run_start_mask(sorted_values)), append=len(sorted_values)
    )


def _tokenize_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(batch["text"], NORMALIZED_WORD_PATTERN)
        encoded = batch["text"].cast(pa.binary()).fill_null(b"")
        # Prefix each text with a newline so that byte offsets match those in TokenizedTexts.
        newline_offsets = np.flatnonzero(
            np.frombuffer(b"\n".join([b"", *encoded.to_pylist()]), np.uint8)
            == ord("\n")
        )
        word_counts = np.diff(
            np.searchsorted(words.starts, newline_offsets), append=len(words.starts)
        )
        line_indices = np.repeat(
            np.arange(len(newline_offsets), dtype=np.uint64), word_counts
        )
        hashes = words.hashes()
        line_bits = len(newline_offsets).bit_length()
        hashes = hashes[
            np.argsort(line_indices << (64 - line_bits) | hashes >> line_bits)
        ]
        distinct_mask = run_start_mask(hashes) | run_start_mask(line_indices)

        lines_with_words = np.flatnonzero(word_counts)
        first_lines = np.searchsorted(newline_offsets, words.text_starts[:-1] - 1)
        text_indices = np.searchsorted(first_lines, lines_with_words, "right") - 1
        packed_lines = _pack_arrays(
            hashes[distinct_mask], _run_lengths(line_indices[distinct_mask])
        )
        line_numbers = (lines_with_words - first_lines[text_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "number": line_numbers,
                "line": packed_lines,
            }
        )


def _build_postings(
    levels: np.ndarray, percent: int, batch: pa.RecordBatch
) -> np.ndarray:
    hashes, sizes = _unpack_arrays(batch["line"])
    hash_bits = _TOKEN_BITS - _LEVEL_BITS
    tokens = levels.take(
        hashes.view(np.int64) & (len(levels) - 1)
    ) << hash_bits | hashes >> (64 - hash_bits)
    line_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    tokens = np.sort(line_indices << _TOKEN_BITS | tokens) & ((1 << _TOKEN_BITS) - 1)

    prefix_lengths = np.minimum(sizes * 2 * (100 - percent) // 100 + 2, sizes)
    token_indices = concat_ranges(offsets_from_counts(sizes)[:-1], prefix_lengths)
    positions = concat_ranges(np.zeros_like(sizes), prefix_lengths)
    line_ids = np.repeat(batch["line_id"].to_numpy(), prefix_lengths)
    sizes = np.repeat(sizes, prefix_lengths)
    next_tokens = tokens.take(token_indices + 1, mode="clip") * (positions + 1 < sizes)
    return np.column_stack(
        [
            mix64(extend_hash(tokens[token_indices], next_tokens)).view(np.int64),
            line_ids,
            sizes,
            positions,
        ]
    )


def _partition_postings(
    levels: np.ndarray, percent: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack postings by bucket, salting very hot signatures to reduce skew.

    Just enough postings stay in the unsalted bucket for the signature to be detected as hot there.
    """
    for batch in slice_batches(
        batches, "line", max_bytes=4 << 20, max_rows=1 << (64 - _TOKEN_BITS)
    ):
        postings = _build_postings(levels, percent, batch)
        postings = postings.take(np.argsort(postings[:, 0]), axis=0)
        run_lengths = _run_lengths(postings[:, 0])
        needs_salt = np.repeat(
            run_lengths > 2 * HOT_SIGNATURE_THRESHOLD + 1, run_lengths
        ) & (
            concat_ranges(np.zeros_like(run_lengths), run_lengths)
            > HOT_SIGNATURE_THRESHOLD
        )
        salt = mix64(postings[:1, 1].view(np.uint64)).view(np.int64)
        bucket_ids = (postings[:, 0] ^ salt * needs_salt) % buckets
        nonempty_buckets, counts = unique_counts(bucket_ids)
        packed = _pack_arrays(
            postings.take(np.argsort(bucket_ids), axis=0),
            counts * len(_POSTING_COLUMNS),
        )
        yield pa.record_batch({"bucket": nonempty_buckets, "postings": packed})


def _find_shared_signatures(bucket: pa.Table) -> pa.Table:
    postings = (
        _unpack_arrays(bucket["postings"])[0]
        .view(np.int64)
        .reshape(-1, len(_POSTING_COLUMNS))
    )
    order = np.argsort(postings[:, 0])
    run_lengths = _run_lengths(postings[order, 0])
    counts = np.repeat(run_lengths, run_lengths)
    columns = dict(zip(_POSTING_COLUMNS, postings.take(order[counts > 1], axis=0).T))
    return pa.table(columns | {"crowded": counts[counts > 1] > HOT_SIGNATURE_THRESHOLD})
