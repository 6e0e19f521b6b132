"""NumPy and Arrow utilities for vectorized tokenization and hashing on executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 256 << 10
SLICE_ROWS = 1024

_SPACE = ord(" ")
# SplitMix64 constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows and ``max_bytes`` bytes of ``column``.

    A row that exceeds ``max_bytes`` gets its own slice.
    """
    for batch in batches:
        offsets = offsets_from_counts(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows


def map_text_batches(
    func: Callable[[pa.RecordBatch], pa.Array], result_type: str, **extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-limited batches of ``text`` and any extra columns."""
    names = ["text", *extra_cols]

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(struct_array.flatten(), names) for struct_array in batches
        )
        return map(func, slice_batches(record_batches, "text"))

    inputs = F.struct(
        "text", *(column.alias(name) for name, column in extra_cols.items())
    )
    return F.arrow_udf(apply_to_batches, result_type)(inputs)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def offsets_from_counts(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_FACTOR)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_FACTOR)
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash by one element."""
    return hashes * np.uint64(_STEP) + next_values


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, length):
        combined = extend_hash(combined, hashes[offset : offset + n_windows])
    return combined


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words, indexed across the whole batch.

    ``pattern`` must be a repeated character class that excludes only ASCII characters.
    """

    def __init__(self, texts: pa.Array, pattern: str):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lowercase_bytes = bytes(range(256)).lower()
        word_bytes = b"".join(re.findall(pattern.encode(), lowercase_bytes))
        translation_table = bytes(
            byte if byte in word_bytes else _SPACE for byte in lowercase_bytes
        )
        self.data = b" ".join([b"", *encoded, b" " * 7]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = 1 + offsets_from_counts([len(text) + 1 for text in encoded])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self._edges), buffers).take(
            2 * word_indices
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = offsets_from_counts(chunk_counts)
        chunk_starts = np.repeat(
            self.starts - 8 * offsets[:-1], chunk_counts
        ) + np.arange(0, 8 * offsets[-1], 8)
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(
            np.uint64
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.zeros(offsets[-1] + 1, np.uint64)
        np.cumsum(mix64(extend_hash(remaining_bytes, chunks)), out=prefix_sums[1:])
        return np.diff(prefix_sums[offsets])

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``padding`` zeros after each text, and the text offsets into that array."""
        offsets = offsets_from_counts(self.counts + padding)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        return padded, offsets
