"""Small synthetic test corpora and helpers for comparing results."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1])] = rng.choice(
            [[], [f"x{rng.randrange(50)}"]]
        )
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, "one", "en", "web"),
    (5, "ONE", None, "web"),
    (6, "Ünï ÇODÉ 😀 \x00 K\x1f 漢字\r\nsecond line\n\n\nsecond line", "zh", "ü"),
    (7, generate_text(7, 40), "en", "web"),
    (7, generate_text(7, 40), "en", "web"),
    (8, generate_text(8, 30), "en", "news"),
    (8, generate_text(9, 30), "en", "news"),
    (None, generate_text(10, 30), "en", None),
    (None, None, None, None),
    (-(2**63), generate_text(10, 30), "en", "news"),
    (9, "\n".join(generate_text(line, 500) for line in range(100, 160)), "en", "books"),
    (10, "x" * 400_000, "en", "books"),
    (11, "la " * 20_000, "en", "books"),
]


def lower(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def bare_words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def to_multiset(df, *columns):
    """Collect the given columns into a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns).collect()
    )


def add_conflicting_columns(df, *extra_columns):
    """Add columns whose names collide with an operator's own columns or require quoting."""
    default_columns = (
        "key",
        "_fields",
        "_FOUND",
        "_wanted",
        "_first",
        "_fresh",
        "own",
        "count",
        "a.b c",
    )
    return df.withColumns(
        {name: F.lit("mine") for name in (*default_columns, *extra_columns)}
    )


def preserves_extra_columns(input_df, result_df):
    """Return whether the passthrough columns added by ``add_conflicting_columns`` are unchanged."""
    columns = [
        f"`{name}`"
        for name in input_df.columns
        if name.startswith("_") or name in ("key", "a.b c")
    ]
    return {tuple(row) for row in result_df.select(*columns).collect()} == {
        ("mine",) * len(columns)
    }
