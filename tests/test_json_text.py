"""Test JSON field and array extraction against Python's parser. The edge-case payloads are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.operators.json_lists import explode_json_list
from salesflow.operators.json_text import JsonObject
from salesflow.plans.orders.lines import explode_lines
from salesflow.plans.orders.records import (
    ORDER_COLUMNS,
    parse_record_fields,
    parse_records,
)
from salesflow.schemas import SCHEMAS
from salesflow.sources.tables import read_for_parsing
from tests.brute_force import values as rules
from tests.support import page, values

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.decimals(-(10**12), 10**12, places=12)
)
TEXTS = st.text() | st.sampled_from(
    ['{"a":1}', "{", "0", "null", "1.123456789,", "\\uD83C"]
)
ELEMENTS = (
    SCALARS
    | TEXTS
    | st.dictionaries(TEXTS, SCALARS | TEXTS | st.lists(SCALARS), max_size=4)
)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "n INT, body STRING")


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(ELEMENTS, max_size=4), min_size=15, max_size=30))
def test_explode_preserves_element_position_type_and_value(spark, arrays):
    df = documents(spark, [rules.dump({"a": elements}) for elements in arrays])
    actual = values(explode_json_list(df, "body", "a", "pos"), "n", "pos", "raw_json")
    expected = [
        (n, pos, value)
        for n, elements in enumerate(arrays)
        for pos, value in enumerate(elements)
    ]
    assert [(n, pos, rules.load(text)) for n, pos, text in actual] == expected


def test_keep_empty_retains_rows_without_elements_and_their_raw_value(spark):
    bodies = [
        '{"a":[]}',
        '{"a":"[1]"}',
        "{}",
        '{"a":[{}]',
        '{"a":[{"n":01.123456789}]}',
        None,
    ]
    exploded_df = explode_json_list(
        documents(spark, bodies), "body", "a", "pos", keep_empty=True
    )
    assert [text for _, text in values(exploded_df, "n", "raw_json")] == [
        "[]",
        '"[1]"',
        None,
        None,
        None,
        None,
    ]
    assert values(exploded_df, "pos") == [None] * len(bodies)


def test_string_starting_with_escaped_brace_is_not_parsed_as_object(spark):
    elements = explode_json_list(
        documents(spark, ['{"a":["\\u007b}"]}']), "body", "a", "pos"
    )
    assert values(elements, "raw_json") == ['"{}"']


def test_only_quoted_zeros_are_truthy_and_only_quoted_numbers_parse_as_timestamps(
    spark,
):
    inputs = [
        0,
        0.0,
        False,
        [],
        {},
        "",
        None,
        "0",
        "0.0",
        "false",
        "[]",
        "{}",
        20251201,
        "20251201",
    ]
    bodies = [json.dumps({"a": {"b": value}, "c": "other"}) for value in inputs]
    payload = JsonObject("body", "parsed", texts=("a.b", "c"))
    df = payload.parse(documents(spark, bodies))
    actual = sorted(
        df.select("n", payload.text("a.b", "c"), payload.time("a.b")).collect()
    )
    assert [text for _, text, _ in actual] == [
        rules.text(value or "other") for value in inputs
    ]
    assert [time for *_, time in actual] == [None] * 13 + [datetime(2025, 12, 1)]


def test_order_lines_preserve_full_numeric_precision(spark):
    line = '{"item_id":"A","unit_price":1.00004999999999999999,"z":{"b":1e400,"a":"\U0001f381"}}'
    body = f'{{"results": [{{"id": 1, "order_items": [{line}]}}]}}'
    pages = spark.createDataFrame([page(1, body=body)], SCHEMAS["order_pages"])
    assert values(explode_lines(parse_records(pages)), "unit_price", "raw_json") == [
        (1, line)
    ]


def test_duplicate_json_key_uses_last_value_regardless_of_type(spark):
    line = '{"item":{"id":"A"},"item":3,"item_id":"B"}'
    orders = [
        f'{{"id":9,"id":1,"buyer":{{"id":5}},"buyer":"x","order_items":7,"order_items":[{line}]}}',
        f'{{"id":2,"buyer":0,"buyer":{{"id":6}},"order_items":[{line}],"order_items":""}}',
    ]
    body = f'{{"results":"soon","results":[{",".join(orders)}]}}'
    pages = spark.createDataFrame([page(1, body=body)], SCHEMAS["order_pages"])
    for records in (parse_records(pages), parse_record_fields(pages)):
        assert values(records, "order_id", "buyer_id", "lacks_items") == [
            (1, None, False),
            (2, 6, True),
        ]
    lines = explode_lines(parse_records(pages))
    assert values(lines, "order_id", "item_id", "reason") == [
        (1, "B", None),
        (2, None, "no_items"),
    ]


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir"])
def test_single_pass_parsing_matches_raw_text_parsing(spark, request, folder):
    pages = read_for_parsing(spark, request.getfixturevalue(folder), "order_pages")
    columns = (
        "page_id",
        "pos",
        *ORDER_COLUMNS,
        "reason",
        "lacks_items AND reason IS NULL",
    )
    assert values(parse_record_fields(pages), *columns) == values(
        parse_records(pages), *columns
    )
