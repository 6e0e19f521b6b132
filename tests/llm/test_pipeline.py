import pytest

import corpus_pipeline
from salesflow.llm.line_dedup import dedupe_lines
from salesflow.llm.reports import read_corpus_table
from salesflow.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    preserves_extra_columns,
    add_conflicting_columns,
)


def run_pipeline_stages(spark, df, data_dir):
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = df = materialize(stage(spark, df, data_dir))
    return stage_outputs


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(
    spark, sample_dir, documents
):
    sample_df = dedupe_lines(read_corpus_table(spark, sample_dir)).where(
        "removed_lines = array() AND n_chars > 900"
    )
    clean_rows = [tuple(row[:4]) for row in sample_df.orderBy("doc_id").take(12)]
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    rewrapped_text = " ".join(
        word + "\n" * (i % 7 == 6) for i, word in enumerate(clean_rows[1][1].split())
    )
    expected_drops = {
        "language_id": [
            (2001, "12345 !!!"),
            (2002, "это совсем другой язык", None),
            (2003, None),
        ],
        "line_dedup": [(2004, clean_rows[0][1].upper().replace(".", "!"))],
        "near_duplicates": [(2005, rewrapped_text)],
        "decontamination": [(2006, benchmark_text)],
    }
    input_df = documents(
        clean_rows + [row for rows in expected_drops.values() for row in rows]
    )
    stage_outputs = run_pipeline_stages(spark, input_df, sample_dir)
    previous_df = input_df
    for name, rows in expected_drops.items():
        assert collect_doc_ids(previous_df) - collect_doc_ids(stage_outputs[name]) == {
            row[0] for row in rows
        }
        assert stage_outputs[name].dtypes == input_df.dtypes
        previous_df = stage_outputs[name]
    assert sorted(map(tuple, previous_df.collect())) == clean_rows


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_handles_edge_cases_and_conflicting_columns(spark, sample_dir, documents, rows):
    input_df = add_conflicting_columns(
        documents(rows), "score", "removed_lines", "contaminated", "n_words"
    )
    *cleaned_dfs, mixed_df = run_pipeline_stages(spark, input_df, sample_dir).values()
    assert all(df.dtypes == input_df.dtypes for df in cleaned_dfs)
    assert preserves_extra_columns(input_df, mixed_df) if rows else mixed_df.isEmpty()


def test_pipeline_runs_end_to_end(spark, sample_dir, sample_rows):
    mixed_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert (
        len({(row.doc_id, row.epoch) for row in mixed_rows})
        == len(mixed_rows)
        > len(sample_rows) / 2
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    targets = {row.source: row.target for row in mixed_rows}
    assert sum(row.n_words for row in mixed_rows) == pytest.approx(
        sum(targets.values()), abs=len(targets)
    )
