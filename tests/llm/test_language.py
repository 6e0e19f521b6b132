import zlib
from collections import Counter, defaultdict

import pytest

from salesflow.llm.language import identify_languages, fit_profiles
from salesflow.llm.reports import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    preserves_extra_columns,
    add_conflicting_columns,
)


def grams(text):
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    ngrams = (
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def profile(counts, size):
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


def find_nearest_language(text, profiles, size, text_profile_size):
    text_profile = profile(grams(text), text_profile_size)
    if not text_profile:
        return "und", 0
    distance, language = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else size
                for ngram, rank in text_profile.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return language, 1 - distance / (len(text_profile) * size)


def test_predictions_match_reference_rank_distance(documents, sample_rows):
    rows = [tuple(row[:3]) for row in sample_rows[:60]] + [
        row for row in EDGE_CASE_DOCUMENTS if row[0] != 10
    ]
    rows += [
        (-1, "123 ... ²", "en"),
        (-2, "İSTANBUL ǅ", "tr"),
        (-3, "twin", "b"),
        (-4, "twin", "a"),
    ]
    rows += [(-5, "longer than one stretch " * 26_000 + "zzz " * 27_000, "long")]
    counts_by_language = defaultdict(Counter)
    for _, text, language, *_ in rows:
        counts_by_language[language] += grams(text)
    profiles = {
        language: profile(counts, 200)
        for language, counts in counts_by_language.items()
        if language
    }
    input_df = add_conflicting_columns(documents(rows), "score", "gram")
    predictions_df = identify_languages(
        input_df, fit_profiles(input_df, size=200), text_profile_size=80
    )
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows) and preserves_extra_columns(
        input_df, predictions_df
    )
    for row in predictions:
        language, score = find_nearest_language(row.text, profiles, 200, 80)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    predictions = {
        row.doc_id: row for row in language_predictions(spark, sample_dir).collect()
    }
    held_out = [
        row for row in sample_rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    ]
    assert {row.doc_id for row in predictions.values() if row.held_out} == {
        row.doc_id for row in held_out
    }
    assert sum(
        predictions[row.doc_id].lang_pred == row.lang for row in held_out
    ) >= 0.98 * len(held_out)


def test_handles_empty_training_set_and_empty_input(no_documents, odd_documents):
    predictions_df = identify_languages(odd_documents, fit_profiles(no_documents))
    assert to_multiset(predictions_df, "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_DOCUMENTS)
    }
    assert identify_languages(no_documents, fit_profiles(odd_documents)).count() == 0


def test_rejects_high_cardinality_language_column(documents):
    with pytest.raises(ValueError, match="more than"):
        fit_profiles(
            documents([(doc_id, "text", str(doc_id)) for doc_id in range(300)])
        )
