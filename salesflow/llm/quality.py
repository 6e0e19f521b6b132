"""Quality rules based on per-document text metrics and boilerplate lines repeated across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.columns import bind
from salesflow.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    array_sum,
    document_key,
    split_lines,
    look_up,
    select_lines,
    or_empty,
    with_struct_fields,
    split_words,
)
from salesflow.operators.groups import with_group_values
from salesflow.session import configure_session
from salesflow.sources.folders import materialize, scratch

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_documents: int = 5,
    min_remaining_percent: int = 25,
    host: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate (see ``find_frequent_lines``) and flag passing documents as ``kept``.

    Adds the ``compute_text_metrics`` fields for the original text, the indices of the ``removed_lines``,
    their ``n_removed_words``, and two rejection flags. ``base_failed`` means too few words or too much
    repetition. ``depleted`` means lines were removed and too few words remain, by count or by
    percentage. Null text stays null and fails like empty text.
    """
    frequent_lines = find_frequent_lines(docs, max_documents, host)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )

    def evaluate_rules(boilerplate: Column) -> Column:
        removed_lines = F.coalesce(boilerplate["numbers"], F.array())
        n_removed_words = F.zeroifnull(boilerplate["n_words"])
        n_remaining = n_words - n_removed_words
        depleted = (n_removed_words > 0) & (
            (n_remaining < min_words)
            | (100 * n_remaining < min_remaining_percent * n_words)
        )
        return F.struct(
            removed_lines.alias("removed_lines"),
            n_removed_words.alias("n_removed_words"),
            base_failed.alias("base_failed"),
            depleted.alias("depleted"),
            (~base_failed & ~depleted).alias("kept"),
        )

    with_metrics = with_struct_fields(docs, compute_text_metrics("text"))
    flagged = look_up(
        with_metrics, document_key(host, "text"), frequent_lines, evaluate_rules
    )
    line_numbers = F.sequence(F.lit(0), F.size(split_lines("text")) - 1)
    return flagged.withColumn(
        "text", select_lines("text", F.array_except(line_numbers, "removed_lines"))
    )


def find_frequent_lines(docs: DataFrame, max_documents: int, host: str) -> DataFrame:
    """Return the ``key`` of each document with frequent lines, and those lines' ``numbers`` and ``n_words``.

    A line is frequent if it occurs in more than ``max_documents`` of its host's documents, regardless
    of the host's total. Case, whitespace and numbers are normalised, and blank lines are never
    frequent. Identical texts count as one document, so exact duplicates don't cause a text to lose lines.
    """
    with scratch(configure_session(docs.sparkSession)) as checkpoint:
        line = F.col("line")
        normalised = split_words(F.regexp_replace(F.lower(line), "[0-9]+", "0"))
        lines = checkpoint(
            docs.select(
                document_key(host, "text").alias("key"),
                F.struct(F.col(host).alias("name")).alias("host"),
                F.posexplode(split_lines("text")).alias("number", "line"),
            )
            .where(line.rlike(WHITESPACE_WORD_PATTERN))
            .withColumn("words", normalised)
            .select(
                "key",
                "host",
                "number",
                F.xxhash64("words").alias("hash"),
                F.size("words").alias("size"),
            )
        )
        return materialize(
            with_group_values(
                lines, ["hash", "host"], "key", documents=F.count_distinct("key.digest")
            )
            .where(F.col("documents") > max_documents)
            .groupBy("key")
            .agg(F.array_sort(F.collect_set(F.struct("number", "size"))).alias("lines"))
            .select(
                "key",
                F.col("lines.number").alias("numbers"),
                array_sum(F.col("lines.size")).alias("n_words"),
            )
        )


def compute_text_metrics(text: str) -> Column:
    """Return a struct of counts over the whole text.

    The fields are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated 5-grams).
    """
    non_blank_lines = F.filter(
        split_lines(text), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(or_empty(text), F.lit(SYMBOL)),
            "n_dup_lines": bind(non_blank_lines, _count_duplicates),
            "n_repeat_words": bind(_word_ngrams(words), _count_repeated_ngram_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(split_words(text), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _word_ngrams(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda first_word, i: F.concat_ws(
            " ", first_word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicates adjacent. Each repeated n-gram counts only the words up to the start of
    the next one, so overlaps are not double-counted.
    """

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicated(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicated)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(ngram_size, F.get(starts, i + 1) - start),
            )
        )

    entries = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    starts = bind(F.sort_array(entries), find_repeated_starts)
    return F.when(
        _count_duplicates(windows) > 0, bind(starts, count_covered_words)
    ).otherwise(0)
