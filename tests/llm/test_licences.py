import random
from collections import Counter

import pytest

from salesflow.llm.licence_templates import TEMPLATES, Template
from salesflow.llm.licences import scan_licences
from salesflow.llm.reports import licence_findings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    bare_words,
    preserves_extra_columns,
    add_conflicting_columns,
)

LICENCE_LABELS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def compute_expected_findings(doc_id, text):
    words = bare_words(text)
    matches = [
        (pos, label)
        for name, label in LICENCE_LABELS_BY_NAME.items()
        for pos in range(len(words))
        if words[pos : pos + name.count(" ") + 1] == name.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def enumerate_template_alignments(text):
    words = dict(enumerate(bare_words(text)))
    for start in range(-30, len(words)):
        for template_index, template in enumerate(TEMPLATES):
            template_words = bare_words(template.text)
            aligned = [
                word if words.get(start + offset) == word else "?"
                for offset, word in enumerate(template_words)
            ]
            phrases = (
                " ".join(bare_words(phrase))
                for phrase in template.key_phrases or [template.text]
            )
            if 5 * aligned.count("?") <= len(aligned) and all(
                f" {phrase} " in f" {' '.join(aligned)} " for phrase in phrases
            ):
                yield start, template_index


def test_detects_licence_names_in_sample_and_edge_cases(
    spark, sample_rows, documents, tmp_path
):
    rows = [tuple(row[:2]) for row in (*sample_rows, *EDGE_CASE_DOCUMENTS)]
    rows += [
        (-1, "CC-BY cc by, cc\nBY; MIT_license. apache licenses, ÀCC by"),
        (-2, "by cc"),
        (-3, "cc cc by by"),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = licence_findings(spark, str(tmp_path))
    columns = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    assert to_multiset(findings_df, *columns) == Counter(
        compute_expected_findings(*row) for row in rows
    )
    for base_labels, labels, score in to_multiset(
        findings_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.8 <= score <= 1 if labels else score == 0


def test_indexed_search_matches_brute_force(documents):
    rng = random.Random(1)

    def corrupt_template(template):
        return " ".join(
            "oops" if rng.random() < 0.1 else word for word in bare_words(template.text)
        )

    texts = [
        " ".join(map(corrupt_template, rng.sample(TEMPLATES, 3))).partition(" ")[2]
        for _ in range(80)
    ]
    scanned_rows = scan_licences(documents(texts)).collect()
    for row in scanned_rows:
        assert [(match.start, match.template) for match in row.matches] == list(
            enumerate_template_alignments(row.text)
        )
    assert any(match.score < 1 for row in scanned_rows for match in row.matches)


def test_key_phrase_disambiguates_licence_versions(documents):
    texts = [
        f"It is under the GNU General Public License, version {version}."
        for version in (2, 3, 4)
    ]
    input_df = add_conflicting_columns(documents(texts), "labels", "score")
    scanned_df = scan_licences(input_df)
    assert set(to_multiset(scanned_df, "doc_id", "labels")) == {
        (0, ("gpl", "gpl-2.0")),
        (1, ("gpl", "gpl-3.0")),
        (2, ("gpl",)),
    }
    assert preserves_extra_columns(input_df, scanned_df)


def test_handles_empty_input_and_rejects_invalid_templates(no_documents):
    assert scan_licences(no_documents).count() == 0
    for template in (Template("x", "single"), Template("x", "two words", ("others",))):
        with pytest.raises(ValueError):
            scan_licences(no_documents, [template])
