"""Jobs that apply one corpus operator to a whole table and report the result for every row.

The data directory holds a Parquet file or directory ``<name>.parquet`` for each table that a job reads.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.archive_reader import read_index, read_records, resolve_revisits
from salesflow.llm.archive_writer import write_archives
from salesflow.llm.decontamination import find_contamination
from salesflow.llm.language import identify_languages, fit_profiles
from salesflow.llm.language_model import fit_language_model, score_texts
from salesflow.llm.licence_templates import FAMILY_NAMES, NOTICES
from salesflow.llm.licences import scan_licences
from salesflow.llm.line_dedup import dedupe_lines
from salesflow.llm.mixing import assign_cyclic_weights, plan_mix
from salesflow.llm.near_duplicates import near_duplicate_groups
from salesflow.llm.quality import apply_quality_rules
from salesflow.session import configure_session
from salesflow.sources.folders import resolve_output_folder
from salesflow.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Check whether a document falls in the first of ``n_folds`` folds, by CRC32 of its id. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document for a corpus-sized mix with weights 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplication, then read the archives back and report each page's record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    folder = resolve_output_folder(spark, out_dir, "archives")
    records = read_records(read_index(write_archives(pages, folder, datetime.now(UTC))))
    page_id = F.try_element_at("headers", F.lit("warc-page-id")).cast("long")
    records = records.withColumn("page_id", page_id).drop(
        "headers", "payload", "path", "url"
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
        "error",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, its removed boilerplate word count, and whether it is kept."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flagged = apply_quality_rules(read_corpus_table(spark, data_dir))
    return flagged.select(
        "doc_id", *metric_columns, "base_failed", "kept", "depleted", "n_removed_words"
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a language model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(docs.where(~held_out(10)))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_profiles(docs.where(~held_out(5))))
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's group of exact and near duplicates, and its link count."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir), count_links=True)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, and all licences detected in it."""
    scanned = scan_licences(read_corpus_table(spark, data_dir), FAMILY_NAMES + NOTICES)
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).cast("long").alias("first_word"),
        F.array_max(family_matches["start"]).cast("long").alias("last_word"),
        F.array_join(
            F.array_sort(F.array_distinct(family_matches["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing near-duplicates of earlier lines in the corpus."""
    cleaned = dedupe_lines(read_corpus_table(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")
