"""Schema and row coverage tests shared by all document reports."""

import pytest

from salesflow.llm import reports
from tests.llm.corpus import to_multiset, add_conflicting_columns

REPORT_SCHEMAS = {
    reports.source_mix: "size bigint, source_size bigint, target double, taken bigint, source string",
    reports.quality_verdicts: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, kept boolean, depleted boolean, n_removed_words bigint"
    ),
    reports.model_scores: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ),
    reports.duplicate_groups: "n_shingles bigint, component_id bigint, group_size bigint, n_links bigint",
    reports.licence_findings: (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,"
        " score double"
    ),
    reports.language_predictions: "held_out boolean, lang_pred string, score double",
    reports.benchmark_overlap: (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    reports.deduplicated_lines: "n_removed bigint, removed_lines array<int>, text string",
}


@pytest.fixture(scope="module")
def wordless_dir(spark, documents, tmp_path_factory):
    """Write a corpus of null or blank documents whose columns conflict with every report column."""
    data_dir = tmp_path_factory.mktemp("wordless")
    report_columns = {
        field.split()[0]
        for schema in REPORT_SCHEMAS.values()
        for field in schema.split(",")
    }
    input_df = documents([(1, None, None, None), (2, ""), (2, ""), (None, " \n")])
    add_conflicting_columns(
        input_df, *report_columns - set(input_df.columns)
    ).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame([(1, "a")], "item_id LONG, text STRING").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_report_returns_every_row_with_declared_schema(spark, wordless_dir, report):
    result_df = report(spark, wordless_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"doc_id bigint, {REPORT_SCHEMAS[report]}"
    )
    assert to_multiset(result_df.checkpoint(), "doc_id") == {
        (1,): 1,
        (2,): 2,
        (None,): 1,
    }
