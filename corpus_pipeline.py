"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
corpus tables. All stages except the last preserve their input columns, regardless of column names.
Nulls, ties and duplicate rows are handled as documented in ``salesflow.llm`` and its operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.decontamination import drop_contaminated
from salesflow.llm.language import identify_languages, fit_profiles
from salesflow.llm.line_dedup import dedupe_lines, has_word
from salesflow.llm.mixing import assign_cyclic_weights, mix_sources
from salesflow.llm.near_duplicates import drop_near_duplicates
from salesflow.llm.reports import SOURCE_WEIGHTS, read_corpus_table
from salesflow.sources.folders import materialize, scratch

# Even a few words of prose in a known language score well above this; other scripts score near 0.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``lang``.

    If no document is labelled, there are no language profiles, so all documents with a letter are kept.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_metadata(docs), profiles)
    return _unpack_metadata(
        scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE), docs.columns
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words as a result."""
    deduped_df = dedupe_lines(_pack_metadata(docs)).where(
        (F.size("removed_lines") == 0) | has_word(F.col("text"))
    )
    return _update_char_count(_unpack_metadata(deduped_df, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a training mix the same size as the input, with one row per sampled document and ``epoch``."""
    return _update_char_count(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator output columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("own"))


def _unpack_metadata(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *(
            name if name == "text" else F.col("own")[name].alias(name)
            for name in columns
        )
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
