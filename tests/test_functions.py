"""Test edge cases of the scalar functions. All malformed text and secrets are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.functions import csv_text, payload, text, times
from salesflow.functions.compact import compact
from tests.brute_force import values as rules


def apply_column_function(spark, function, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "x STRING")
    return [row[0] for row in df.select(function("x")).collect()]


def with_json_input(function):
    return lambda column: function(payload.parse_value(column))


def with_timestamp_input(function):
    return lambda column: function(times.parse_timestamp(column))


UNPARSABLE_JSON = ["", '{"a":1} x', '{"a":1}}', "1,2", "[1]]", "{'a':1}", "NaN", "[1,]"]


JSON_DOCUMENTS = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.text()
    | st.decimals(-(10**30), 10**30),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_DOCUMENTS, min_size=10, max_size=30))
def test_compact_preserves_values_and_is_idempotent(spark, documents):
    compacted = apply_column_function(
        spark, compact, [f"[ {rules.dump(document)} ]" for document in documents]
    )
    assert [rules.load(json_text)[0] for json_text in compacted] == documents
    assert apply_column_function(spark, compact, compacted) == compacted


def test_very_long_strings_are_not_truncated(spark):
    comment = 'é"\\\U0001f381 1.5,\n' * 200_000
    document = {"n": 1e100, "comment": comment, "tags": ["t"] * 100_000}
    assert (
        json.loads(apply_column_function(spark, compact, [json.dumps(document)])[0])
        == document
    )
    row = '"' + comment.replace('"', '""') + '"' + ",x" * 100_000
    assert apply_column_function(spark, csv_text.csv_rows, [f"{row}\nlast"]) == [
        [row, "last"]
    ]
    spaced = "a" + " " * 500_000 + "b"
    assert apply_column_function(spark, text.strip, [f" {spaced} "]) == [spaced]


def test_time_literal_handles_utc_offsets_and_dst_gaps(spark):
    tz_aware_time = datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=-3)))
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 1)
    actual = (
        spark.range(1)
        .select(*map(times.time_literal, [tz_aware_time, dst_gap_time]))
        .first()
    )
    assert list(actual) == [datetime(2025, 1, 1, 3), dst_gap_time]
