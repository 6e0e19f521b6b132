"""Detect licence notices using a positional inverted index of their rarest words.

The index maps each word to its (template, offset) postings. Every indexed word in a text votes for a
template start position, and only positions with at least two votes are verified word by word. Templates
are defined in code, so the index is a literal in the query plan and no text is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import bind, indices_where
from salesflow.llm.columns import (
    NORMALIZED_WORD_PATTERN,
    ascii_lower,
    with_struct_fields,
    split_words,
)
from salesflow.llm.licence_templates import TEMPLATES, Template

_MIN_VOTES = 2


class _Pattern(NamedTuple):
    label: str
    words: list[str]
    mandatory: list[int]
    spare: int


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_percent: int = 80
) -> DataFrame:
    """Add each text's ``n_words``, its licence ``matches``, their ``labels`` and the best ``score``.

    A template matches when all its key phrases and at least ``min_percent`` of its words appear at the
    expected offsets, ignoring ASCII case and punctuation. Each match has a ``start`` (0-based word offset),
    a ``template`` index, a ``label`` and a ``score`` (the fraction of template words matched). All matches,
    including overlapping ones, are returned sorted by start and template. A text with no match scores 0.
    """
    patterns = [_compile_template(template, min_percent) for template in templates]
    words = split_words(ascii_lower("text"), NORMALIZED_WORD_PATTERN)
    index = _build_inverted_index(
        patterns, _document_frequencies(docs, words, patterns)
    )

    def build_summary(n_words: Column, matches: Column) -> Column:
        return F.struct(
            n_words.cast("long").alias("n_words"),
            matches.alias("matches"),
            F.array_sort(F.array_distinct(matches["label"])).alias("labels"),
            F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        matches = _verify_candidates(words, _find_candidates(words, index), patterns)
        return bind(
            matches, lambda bound_matches: build_summary(F.size(words), bound_matches)
        )

    return with_struct_fields(docs, bind(words, scan_words))


def _compile_template(template: Template, min_percent: int) -> _Pattern:
    """Compile a template into its words, mandatory word offsets and maximum number of mismatches."""
    words, *phrases = (
        re.findall(NORMALIZED_WORD_PATTERN, text.encode().lower().decode())
        for text in (template.text, *(template.key_phrases or [template.text]))
    )
    if len(words) < _MIN_VOTES:
        raise ValueError(
            f"a template needs at least {_MIN_VOTES} words: {template.text!r}"
        )
    mandatory = set()
    for phrase in phrases:
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not starts:
            raise ValueError(f"{' '.join(phrase)!r} is no phrase of {template.text!r}")
        mandatory.update(range(starts[0], starts[0] + len(phrase)))
    max_mismatches = min(
        len(words) * (100 - min_percent) // 100,
        len(words) - max(len(mandatory), _MIN_VOTES),
    )
    return _Pattern(template.label, words, sorted(mandatory), max_mismatches)


def _document_frequencies(
    docs: DataFrame, words: Column, patterns: list[_Pattern]
) -> Counter[str]:
    """Count the documents containing each template word. A lower count means a higher IDF."""
    vocabulary = sorted({word for pattern in patterns for word in pattern.words})
    matched_words = F.array_distinct(
        F.filter(words, lambda word: word.isin(vocabulary))
    )
    return Counter(
        dict(
            docs.select(F.explode(matched_words).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
    )


def _build_inverted_index(
    patterns: list[_Pattern], doc_freqs: Counter[str]
) -> dict[str, list[tuple[int, int]]]:
    """Index enough of each template's rarest words that any match contains at least two of them."""
    postings = defaultdict(list)
    for template_id, pattern in enumerate(patterns):
        by_rarity = sorted(
            enumerate(pattern.words), key=lambda entry: doc_freqs[entry[1]]
        )
        for offset, word in by_rarity[: pattern.spare + _MIN_VOTES]:
            postings[word].append((template_id, offset))
    return postings


def _find_candidates(words: Column, index: dict[str, list[tuple[int, int]]]) -> Column:
    """Return the distinct (``start``, ``template``) pairs that receive at least two votes."""
    postings = F.map_from_arrays(
        F.lit(list(index)),
        F.lit(
            [
                [list(posting) for posting in posting_list]
                for posting_list in index.values()
            ]
        ),
    )

    def get_votes(position: Column) -> Column:
        return F.transform(
            postings[words[position]],
            lambda posting: F.struct(
                (position - posting[1]).alias("start"), posting[0].alias("template")
            ),
        )

    def find_repeated_votes(votes: Column) -> Column:
        def is_second_occurrence(vote: Column, i: Column) -> Column:
            return (vote == F.get(votes, i - 1)) & ~vote.eqNullSafe(F.get(votes, i - 2))

        return F.filter(votes, is_second_occurrence)

    positions = indices_where(words, lambda word: word.isin(list(index)))
    return bind(
        F.sort_array(F.flatten(F.transform(positions, get_votes))), find_repeated_votes
    )


def _verify_candidates(
    words: Column, candidates: Column, patterns: list[_Pattern]
) -> Column:
    pattern_literals = F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in pattern._asdict().items())
            )
            for pattern in patterns
        )
    )

    def match_candidate(candidate: Column) -> Column:
        start = candidate["start"]
        pattern = pattern_literals[candidate["template"]]

        def score_if_match(mismatches: Column) -> Column:
            is_match = (F.size(mismatches) <= pattern["spare"]) & ~F.arrays_overlap(
                mismatches, pattern["mandatory"]
            )
            score = 1 - F.size(mismatches) / F.size(pattern["words"])
            return F.when(
                is_match,
                candidate.withField("label", pattern["label"]).withField(
                    "score", score
                ),
            )

        mismatches = F.transform(
            pattern["words"],
            lambda word, offset: F.when(
                ~word.eqNullSafe(F.get(words, start + offset)), offset
            ),
        )
        return bind(F.array_compact(mismatches), score_if_match)

    return F.array_compact(F.transform(candidates, match_candidate))
