import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from salesflow.llm import decontamination
from salesflow.llm.arrays import TokenizedTexts
from salesflow.llm.columns import NORMALIZED_WORD_PATTERN
from salesflow.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from salesflow.llm.reports import benchmark_overlap, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    bare_words,
    preserves_extra_columns,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id LONG, text STRING"


def compute_expected_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = bare_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = bare_words(text)
        hits = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hits), tuple(sorted(item_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def test_benchmark_overlap_matches_reference_on_sample(spark, sample_dir, sample_rows):
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = Counter(
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in compute_expected_contamination(
            sample_rows, items
        )
    )
    assert to_multiset(benchmark_overlap(spark, sample_dir), "*") == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("shard_bytes", [250, 10**6])
def test_edge_cases_match_reference_regardless_of_shard_size(
    spark, documents, shard_bytes
):
    passage = generate_text(1, 30)
    items = [
        (10, passage),
        (10, passage),
        (9, passage[20:]),
        (2, "One!"),
        (3, "la la"),
        (None, "second line"),
    ]
    items += [(4, None), (5, "..."), (6, generate_text(7, 14)), (7, "split apart")]
    rows = EDGE_CASE_DOCUMENTS + [
        (20, f"é, {passage.upper()}"),
        (21, passage[:60]),
        (22, "split"),
        (23, "apart"),
    ]
    rows += [(24, f"one {generate_text(3, 19)}"), (25, f"one {generate_text(3, 20)}")]
    input_df = add_conflicting_columns(documents(rows), "spans", "n_hit")
    result_df = find_contamination(
        input_df, spark.createDataFrame(items, ITEM_SCHEMA), shard_bytes=shard_bytes
    )
    assert to_multiset(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == Counter(compute_expected_contamination(rows, items))
    assert preserves_extra_columns(input_df, result_df)


def test_removes_contaminated_spans_or_documents(spark, documents):
    benchmark_df = spark.createDataFrame([(1, "secret answer")], ITEM_SCHEMA)
    texts = [
        "😀 é Secret, answer! And SECRET answer",
        None,
        "no secret",
        f"secret answer {generate_text(1, 50)}",
    ]
    docs_df = add_conflicting_columns(documents(texts), "contaminated")
    cleaned_texts = dict(
        to_multiset(
            remove_contaminated_spans(docs_df, benchmark_df), "doc_id", "text"
        ).keys()
    )
    assert cleaned_texts == {
        0: "😀 é \n! And \n",
        1: None,
        2: "no secret",
        3: f"\n {generate_text(1, 50)}",
    }
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df).collect())
        == sorted(docs_df.collect())[1:]
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda tokenized: np.ones(len(tokenized.starts), np.uint64),
    )
    ngram_index = decontamination._build_ngram_index(
        pa.table({"item_id": [1, 2], "text": ["a b", "c d"]}), 13
    )
    positions, _ = decontamination._find_occurrences(
        ngram_index,
        TokenizedTexts(pa.array(["a d c d x a b"]), NORMALIZED_WORD_PATTERN),
    )
    assert positions.tolist() == [2, 5]


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_documents, no_documents):
    assert drop_contaminated(
        odd_documents, spark.createDataFrame([], ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_DOCUMENTS)
    assert (
        find_contamination(
            no_documents, spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
