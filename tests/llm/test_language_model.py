import math
import zlib
from collections import Counter

import numpy as np
import pytest

from salesflow.llm.language_model import fit_language_model, score_texts
from salesflow.llm.maxent import (
    OUTCOMES,
    accumulate_gradient,
    build_class_tree,
    unpack_gradient,
    log_probabilities,
)
from salesflow.llm.reports import model_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    lower,
    spaced_words,
    add_conflicting_columns,
)


def tokens(text):
    return [*spaced_words(lower(text)), None]


def compute_unigram_scores(train_rows, rows):
    counts = Counter(token for row in train_rows for token in tokens(row[1]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        frequencies = [counts[token] for token in tokens(text)]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), round(score, 4)


def to_base_score_multiset(rows):
    return Counter(
        (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 4))
        for row in rows
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir, sample_rows
):
    scored_rows = model_scores(spark, sample_dir).collect()
    train_rows = [
        row for row in sample_rows if zlib.crc32(str(row.doc_id).encode()) % 10
    ]
    assert to_base_score_multiset(scored_rows) == Counter(
        compute_unigram_scores(train_rows, sample_rows)
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens(row.text)) for row in train_rows)
    }
    held_out = [row for row in scored_rows if row.held_out]
    assert len(held_out) == len(sample_rows) - len(train_rows)
    assert sum(row.score > row.base_score for row in held_out) >= 0.85 * len(held_out)


def test_scores_edge_cases_with_most_tokens_in_rare_class(odd_documents):
    docs_df = add_conflicting_columns(odd_documents, "rare", "row", "score")
    scored_rows = score_texts(
        docs_df,
        fit_language_model(docs_df.where("doc_id > 6"), table_bits=10, max_leaves=5),
    ).collect()
    train_rows = [row for row in EDGE_CASE_DOCUMENTS if (row[0] or 0) > 6]
    assert to_base_score_multiset(scored_rows) == Counter(
        compute_unigram_scores(train_rows, EDGE_CASE_DOCUMENTS)
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_learns_word_order_and_skip_grams_regardless_of_partitioning(documents):
    train_df = documents(
        [
            f"{('if', 'either')[n % 2]} w{n} {('then', 'or')[n % 2]} stop"
            for n in range(600)
        ]
    )
    model = fit_language_model(
        train_df, steps=2, epochs=2, table_bits=12, max_leaves=20
    )
    test_df = documents(["if new then stop", "if new or stop", "stop then new if"])
    correct_score, wrong_skip_score, reversed_score = (
        row.score for row in sorted(score_texts(test_df, model).collect())
    )
    assert correct_score > wrong_skip_score + 0.1 > reversed_score + 0.5
    model_weights = [
        fit_language_model(train_df.repartition(n), steps=2, table_bits=4).weights
        for n in (1, 3)
    ]
    assert np.allclose(*model_weights, atol=1e-3)


def test_handles_empty_training_set_and_empty_input(no_documents, documents):
    model = fit_language_model(no_documents, steps=1, table_bits=4)
    assert to_multiset(score_texts(documents(["a b"]), model), "*") == {
        (0, 3, 0, 0.0, 0.0): 1
    }
    assert score_texts(no_documents, model).count() == 0


@pytest.fixture
def random_model():
    rng = np.random.default_rng(1)
    return build_class_tree(np.arange(99), rng.pareto(1, 100) + 0.1), rng.normal(
        size=(8, OUTCOMES)
    ).astype(np.float32)


def test_conditional_probabilities_sum_to_one(random_model):
    leaves = np.array([[3, 7, 99, last_leaf] for last_leaf in range(100)]).ravel()
    log_probs = log_probabilities(*random_model, leaves, np.arange(0, 401, 4))
    assert np.sum(10 ** log_probs[3::4]) == pytest.approx(1, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_differences(random_model):
    (class_tree, weights), batch = random_model, (
        np.array([5, 1, 99, 5, 42, 0]),
        np.array([0, 4, 6]),
    )
    gradient_sums = np.zeros((OUTCOMES + 1) * 8, np.float32)
    accumulate_gradient(gradient_sums, class_tree, weights, *batch)
    for index in np.ndindex(weights.shape):
        step = np.zeros_like(weights)
        step[index] = 0.01
        ll_plus, ll_minus = (
            log_probabilities(class_tree, weights + delta, *batch).sum()
            for delta in (step, -step)
        )
        assert unpack_gradient(gradient_sums)[0][index] == pytest.approx(
            (ll_plus - ll_minus) * math.log(10) / 0.02, abs=0.01
        )
