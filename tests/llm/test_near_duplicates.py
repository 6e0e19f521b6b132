import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from salesflow.llm.prefix_tree import OrderedSet, build_tree, probe
from salesflow.llm.reports import duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    apply_random_edits,
    lower,
    preserves_extra_columns,
    generate_text,
    spaced_words,
    add_conflicting_columns,
)

COLUMNS = "doc_id", "n_shingles", "component_id"


def shingles(text):
    words = spaced_words(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_components(rows):
    """Compute connected components by comparing all document pairs that share a shingle."""
    shingle_sets = [shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for row_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_index)
    components = [{row_index} for row_index in range(len(rows))]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if (
            100 * overlap
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and components[a] is not components[b]
        ):
            components[a] |= components[b]
            for member in list(components[b]):
                components[member] = components[a]
    component_ids = (
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    )
    return Counter(zip((row[0] for row in rows), map(len, shingle_sets), component_ids))


def count_similar_documents(rows):
    """Return a multiset of (doc_id, number of other similar rows) pairs."""
    shingle_sets = [shingles(row[1]) for row in rows]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
    return Counter(
        (row[0], link_counts[row_index]) for row_index, row in enumerate(rows)
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_rows):
    groups_df = duplicate_groups(spark, sample_dir)
    assert to_multiset(groups_df, *COLUMNS) == compute_expected_components(sample_rows)
    assert to_multiset(groups_df, "doc_id", "n_links") == count_similar_documents(
        sample_rows
    )


def test_counts_links_once_across_tiles_including_exact_duplicates(documents):
    base_words = generate_text(0, 300).split()
    texts = [
        apply_random_edits(generate_text(1, 90), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [" ".join(base_words[start : start + 74]) for start in range(0, 200, 10)]
    texts += texts[::7] * 2 + [text.upper() for text in texts[::11]]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, 100))
    groups_df = near_duplicate_groups(
        documents(rows), block_symbols=400, count_links=True
    )
    assert to_multiset(groups_df, *COLUMNS) == compute_expected_components(rows)
    assert to_multiset(groups_df, "doc_id", "n_links") == count_similar_documents(rows)


@pytest.mark.parametrize("block_symbols", [400, 1 << 16])
def test_groups_variants_chains_and_shared_passages_near_threshold(
    documents, block_symbols
):
    rng = random.Random(block_symbols)
    base_words = generate_text(0, 700).split()
    texts = [
        apply_random_edits(generate_text(1, 90), seed, 2 + seed % 4)
        for seed in range(150)
    ]
    texts += [apply_random_edits(generate_text(2, 200), seed, 2) for seed in range(100)]
    texts += [
        " ".join(base_words[start : start + 74])
        for start in (*range(0, 200, 10), *range(300, 600, 11))
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, seed % 25)}"
        for seed in range(80)
    ]
    texts += [
        generate_text(seed, 3 + seed % 9, vocabulary=2) for seed in range(120)
    ] + [generate_text(4, 50)] * 60
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    rng.shuffle(rows)
    assert to_multiset(
        near_duplicate_groups(documents(rows), block_symbols=block_symbols), *COLUMNS
    ) == compute_expected_components(rows)


def test_handles_edge_cases(odd_documents):
    assert to_multiset(
        near_duplicate_groups(odd_documents), *COLUMNS
    ) == compute_expected_components(EDGE_CASE_DOCUMENTS)


def test_deduplication_keeps_one_row_per_group(odd_documents):
    input_df = add_conflicting_columns(odd_documents, "rank", "text_id", "size")
    deduplicated_df = drop_near_duplicates(input_df)
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (1, 2, 3, 4, 6, 7, 8, 8, None, -(2**63), 9, 10, 11)
    )
    assert deduplicated_df.columns == input_df.columns and preserves_extra_columns(
        input_df, deduplicated_df
    )


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
        min_size=1,
        max_size=25,
    )
)
def test_prefix_tree_does_not_prune_similar_pairs(set_specs):
    weights = np.array([1, 3, 1, 2, 5, 1, 1, 8])
    sets = []
    for set_id, (symbols, unshared_weight) in enumerate(set_specs):
        suffix_weights = np.append(np.cumsum(weights[sorted(symbols)][::-1])[::-1], 0)
        sets.append(
            OrderedSet(
                set_id,
                suffix_weights[0] + unshared_weight,
                np.array(sorted(symbols)),
                suffix_weights,
            )
        )
    actual_pairs = {
        (a, b)
        for a, similar_ids in probe(build_tree(sets), tuple(sets), weights, 75)
        for b in similar_ids
    }
    overlaps = {
        (a.number, b.number): weights[np.intersect1d(a.symbols, b.symbols)].sum()
        for a in sets
        for b in sets
    }
    assert actual_pairs == {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 7 * overlap >= 3 * (sets[a].size + sets[b].size)
    }
