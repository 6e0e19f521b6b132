from collections import Counter
from itertools import product

from salesflow.llm.quality import apply_quality_rules
from salesflow.llm.reports import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    preserves_extra_columns,
    generate_text,
    spaced_words,
    add_conflicting_columns,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_metrics_match_reference(spark, sample_dir, sample_rows):
    result_df = quality_verdicts(spark, sample_dir)
    assert to_multiset(result_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(row.doc_id, row.text) for row in sample_rows
    )
    outcome_counts = to_multiset(result_df, "base_failed", "kept")
    assert outcome_counts[True, True] == 0 and outcome_counts[
        False, False
    ] < 0.01 * len(sample_rows)


def test_handles_edge_cases_and_overlapping_repeated_ngrams(documents):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_text(n, n, vocabulary=2) + " #<|") for n in range(40)
    ]
    input_df = add_conflicting_columns(
        documents(rows), "n_words", "kept", "line", "host"
    )
    result_df = apply_quality_rules(input_df, max_documents=100)
    assert to_multiset(result_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(*row[:2]) for row in rows
    )
    assert to_multiset(result_df, "text") == Counter((row[1],) for row in rows)
    assert preserves_extra_columns(input_df, result_df)


def test_computes_line_frequency_per_host(documents):
    def make_body(index):
        return " ".join(f"{chr(97 + index)}{letter}" for letter in "abcdefghijkl")

    footer = "Page {} of our shop, where all is cheap and nothing ever breaks"
    rows = [(n, f"{make_body(n)}\n\n{footer.format(n)}", "en", None) for n in range(6)]
    rows += [(10, f"  {footer.format(99).upper()}\nhello there", "en", None)]
    rows += [(11, footer.format(1), "en", "elsewhere")]
    rows += [(20 + n, make_body(20), "en", None) for n in range(9)]
    results_by_id = {
        row.doc_id: row for row in apply_quality_rules(documents(rows)).collect()
    }
    assert (
        results_by_id[0].text,
        results_by_id[0].removed_lines,
        results_by_id[0].kept,
    ) == (f"{make_body(0)}\n", [2], True)
    assert (
        results_by_id[10].text,
        results_by_id[10].base_failed,
        results_by_id[10].kept,
    ) == ("hello there", False, False)
    assert all(
        results_by_id[n].kept and not results_by_id[n].removed_lines
        for n in (11, *range(20, 29))
    )
    assert (
        apply_quality_rules(documents(rows), max_documents=6)
        .where("n_removed_words > 0")
        .count()
        == 7
    )
    assert (
        apply_quality_rules(documents(rows), max_documents=7)
        .where("n_removed_words > 0")
        .count()
        == 0
    )


def test_unrelated_documents_on_same_host_do_not_affect_results(documents):
    unique_words = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    boilerplate = (
        "This page has moved and all that it held is now found in our new shop"
    )
    pages = [f"{boilerplate}\n{word}" for word in unique_words[:6]]
    expected = Counter((doc_id, (0,), False, True, False) for doc_id in range(6))
    for unrelated_pages in ([], unique_words[6:]):
        result_df = apply_quality_rules(documents(pages + unrelated_pages)).where(
            "doc_id < 6"
        )
        assert (
            to_multiset(
                result_df, "doc_id", "removed_lines", "base_failed", "depleted", "kept"
            )
            == expected
        )


def test_handles_empty_input(no_documents):
    assert apply_quality_rules(no_documents).count() == 0
