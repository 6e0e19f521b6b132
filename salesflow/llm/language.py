"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length 1 to 3 within words. A word is a run of
lowercased letters padded with a space on each side. Frequency ties are broken by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    offsets_from_counts,
    map_text_batches,
    concat_ranges,
    slice_batches,
    make_struct_array,
    unique_counts,
)
from salesflow.llm.columns import with_struct_fields
from salesflow.session import configure_session

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Every letter's code point fits in 18 bits, so packing a trigram into 64 bits leaves 10 for the text index.
_LETTER_BITS = 18
_GRAM_BITS = 3 * _LETTER_BITS
_SPACE = ord(" ")
_CHUNK_CHARS = 600_000


class LanguageProfiles(NamedTuple):
    """Per-language ``ranks`` of the sorted n-grams in ``grams``. A rank of ``size`` marks a missing n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_profiles(docs_df: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit an n-gram profile for each ``lang`` from all its texts, skipping rows with a null ``lang``.

    The result is limited to ``size`` n-grams per language and at most ``MAX_LANGUAGES`` languages.
    """
    configure_session(docs_df.sparkSession)
    labeled_df = docs_df.select("lang", "text").where(F.col("lang").isNotNull())
    if labeled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top_ngrams = (
        labeled_df.mapInArrow(
            partial(_count_by_language, _build_letter_table()),
            "lang STRING, gram LONG, count LONG",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= size)
        .toArrow()
    )
    languages, row_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    # No n-gram encodes to 0, so that column is reserved for out-of-vocabulary n-grams.
    ngrams, col_indices = np.unique(
        np.append(top_ngrams["gram"].to_numpy(), 0).astype(np.uint64),
        return_inverse=True,
    )
    ranks = np.full((len(languages), len(ngrams)), size, np.min_scalar_type(size))
    ranks[row_indices, col_indices[:-1]] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language with the closest profile to each text, and a similarity ``score``.

    The out-of-place distance sums the rank differences of the text's n-grams. An n-gram missing from the
    language profile incurs a penalty equal to the profile size. Scores range from 0 (no overlap) to 1
    (identical ranks), and ties go to the first language in code point order. The result is ``und`` with
    score 0 if the text is null or has no letters, or if there are no language profiles.
    """
    configure_session(docs_df.sparkSession)
    predict = partial(
        _predict_languages,
        _build_letter_table(),
        profiles,
        min(text_profile_size, profiles.size),
    )
    return with_struct_fields(
        docs_df, map_text_batches(predict, "lang_pred STRING, score DOUBLE")
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    codepoints = np.arange(1 << _LETTER_BITS, dtype=np.uint32)
    letters = np.where(np.char.isalpha(codepoints.view("U1")), codepoints, _SPACE)
    for codepoint in np.flatnonzero(np.char.istitle(letters.view("U1"))):
        letters[codepoint] = ord(chr(codepoint).lower()[0])
    return letters


def _count_ngrams(
    letters: np.ndarray, texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count n-grams per group of texts. Return group IDs, n-grams and counts, sorted by group and n-gram."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), np.uint32)
    char_groups = np.repeat(group_ids.astype(np.uint16), [len(text) for text in padded])
    chunk_results = (
        unique_counts(
            _encode_ngrams(
                letters,
                codepoints[i : i + _CHUNK_CHARS + 2],
                char_groups[i : i + _CHUNK_CHARS],
            )
        )
        for i in range(0, len(char_groups), _CHUNK_CHARS)
    )
    keys, counts = next(chunk_results)
    for chunk_keys, chunk_counts in chunk_results:
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return (keys >> _GRAM_BITS).astype(np.int64), keys & ((1 << _GRAM_BITS) - 1), counts


def _encode_ngrams(
    letters: np.ndarray, codepoints: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Pack n-grams into uint64 keys with the group ID in the high bits. The last two code points are lookahead."""
    normalized = letters.take(codepoints, mode="clip").astype(np.uint64)
    is_letter = normalized != _SPACE
    unigrams = (
        group_ids.astype(np.uint64) << _GRAM_BITS | normalized[:-2] << 2 * _LETTER_BITS
    )
    bigrams = unigrams | normalized[1:-1] << _LETTER_BITS
    trigrams = bigrams | normalized[2:]
    first_is_alpha = is_letter[:-2]
    second_is_alpha = is_letter[1:-1]
    return np.concatenate(
        [
            unigrams[first_is_alpha],
            bigrams[first_is_alpha | second_is_alpha],
            trigrams[second_is_alpha],
        ]
    )


def _count_by_language(
    letters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", max_bytes=512 << 10):
        languages = batch["lang"].dictionary_encode()
        language_ids, ngrams, counts = _count_ngrams(
            letters, batch["text"], languages.indices.to_numpy()
        )
        labels = languages.dictionary.take(language_ids)
        yield pa.record_batch(
            {"lang": labels, "gram": ngrams.view(np.int64), "count": counts}
        )


def _predict_languages(
    letters: np.ndarray, profiles: LanguageProfiles, size: int, batch: pa.RecordBatch
) -> pa.Array:
    text_ids, ngrams, counts = _count_ngrams(
        letters, batch["text"], np.arange(len(batch))
    )
    frequency_order = np.argsort((text_ids << 40) - counts, kind="stable")
    distinct_counts = np.bincount(text_ids, minlength=len(batch))
    profile_sizes = np.minimum(distinct_counts, size)
    top_idx = frequency_order[
        concat_ranges(offsets_from_counts(distinct_counts)[:-1], profile_sizes)
    ]
    text_ids = text_ids[top_idx]
    ngrams = ngrams[top_idx]
    ranks = concat_ranges(np.zeros_like(profile_sizes), profile_sizes)

    col_indices = np.searchsorted(profiles.grams, ngrams, "right") - 1
    col_indices[profiles.grams[col_indices] != ngrams] = 0
    predictions = np.full(len(batch), UNDETERMINED, object)
    best_scores = np.full(len(batch), -1.0)
    for language, language_ranks in zip(profiles.languages, profiles.ranks):
        expected_ranks = language_ranks[col_indices].astype(np.int64)
        out_of_place = np.where(
            expected_ranks < profiles.size,
            np.abs(expected_ranks - ranks),
            profiles.size,
        )
        scores = 1 - np.bincount(text_ids, out_of_place, len(batch)) / (
            np.maximum(profile_sizes, 1) * profiles.size
        )
        is_better = (profile_sizes > 0) & (scores > best_scores)
        predictions[is_better], best_scores[is_better] = language, scores[is_better]
    return make_struct_array(
        lang_pred=pa.array(predictions, pa.string()), score=np.maximum(best_scores, 0)
    )
