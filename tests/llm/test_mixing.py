from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from salesflow.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from salesflow.llm.reports import source_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    preserves_extra_columns,
    generate_text,
    spaced_words,
    add_conflicting_columns,
)


def redistribute_targets(sizes, weights, total):
    targets, weights = dict.fromkeys(sizes, 0), dict(weights)
    while weights:
        allocations = {
            source: Fraction(total * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            total -= targets[source]
            del weights[source]
    return targets


def assert_valid_mixing_plan(rows, weights=None, total=None, slack=0):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes,
        weights or dict(zip(sorted_sources, cycle([5, 2, 1]))),
        total or sizes.total(),
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert abs(sampled_sizes[row.source] - row.target) <= 0.501 + slack
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    truncated_counts = Counter(
        row.source for row in set(rows) if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) <= {1}


def test_sample_mix_meets_word_count_targets(spark, sample_dir, sample_rows):
    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        row.doc_id: len(spaced_words(row.text)) for row in sample_rows
    }
    assert_valid_mixing_plan(rows)


@pytest.fixture(scope="module")
def uneven(documents):
    sources = (
        ["hot"] * 300 + ["small"] * 25 + ["tiny"] * 2 + ["unwanted"] * 5 + [None] * 40
    )
    return documents(
        [
            (n, generate_text(n, 1 + n % 17), "en", source)
            for n, source in enumerate(sources)
        ]
    )


@pytest.mark.parametrize("total", [None, 10**6])
def test_redistributes_shortfall_from_capped_sources(spark, uneven, total):
    weights = {"hot": 1, "small": 3, "tiny": 9, None: 1}
    weights_df = spark.createDataFrame(
        [*weights.items(), ("absent", 4)], "source STRING, weight LONG"
    )
    assert_valid_mixing_plan(
        plan_mix(uneven, weights_df, total).collect(), weights, total
    )


def test_mix_matches_plan_regardless_of_partitioning(uneven):
    weights_df = assign_cyclic_weights(uneven, (5, 2, 1))
    plan = {row.doc_id: row for row in plan_mix(uneven, weights_df).collect()}
    word_counts = Counter()
    for row in mix_sources(uneven.repartition(5), weights_df).collect():
        assert plan[row.doc_id].text.startswith(row.text)
        assert len(spaced_words(row.text)) == row.n_words
        word_counts[row.doc_id] += row.n_words
    assert word_counts == {
        doc_id: row.taken for doc_id, row in plan.items() if row.taken
    }


def test_handles_edge_cases_and_conflicting_columns(odd_documents):
    input_df = add_conflicting_columns(odd_documents, "size", "taken", "weight", "draw")
    plan_df = plan_mix(input_df, assign_cyclic_weights(input_df, (5, 2, 1)))
    assert to_multiset(plan_df, "doc_id", "size") == Counter(
        (row[0], len(spaced_words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert_valid_mixing_plan(plan_df.collect(), slack=1)
    assert preserves_extra_columns(input_df, plan_df)


def test_handles_empty_input(no_documents):
    weights_df = assign_cyclic_weights(no_documents, (1,))
    assert plan_mix(no_documents, weights_df, size=F.length("text")).count() == 0
