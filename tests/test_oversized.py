"""Test values that exceed Spark's JSON parser limits, and other JSON edge cases. All inputs are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.functions.compact import compact
from salesflow.functions.oversized import shielded
from salesflow.jobs import all_jobs
from salesflow.plans.billing.periods import billing_latest_period
from salesflow.plans.orders.lines import order_items_explode
from salesflow.plans.orders.records import orders_flatten
from tests.support import at, page, values, write_tables

OVERSIZED_JSON_VALUES = [
    '"' + 'é😀\\"' + "x" * 20_000_100 + '"',
    "9" * 1100,
    '[{"]":' * 550 + '"[ {"' + "}]" * 550,
    '{"' + "n" * 60_000 + '":1}',
]


def record(order_id, extra):
    return f'{{"id":{order_id},"extra":{extra},"status":"paid","order_items":[{{"item_id":"A"}}]}}'


@pytest.fixture(scope="module")
def oversized_dir(spark, tmp_path_factory):
    pages = [
        page(
            n,
            body=f'{{"results":[{record(10 * n, extra)}, {record(10 * n + 1, 0)}, 7],"paging":{{"total":3}}}}',
        )
        for n, extra in enumerate(OVERSIZED_JSON_VALUES, start=1)
    ]
    return write_tables(tmp_path_factory.mktemp("oversized"), order_pages=pages)


ORDER_IDS = [10, 11, 20, 21, 30, 31, 40, 41]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("orders_flatten", "order_id", ORDER_IDS),
        ("order_page_scan", "total", [3] * 12),
        ("run_page_walk", "records_read", [3]),
    ],
)
def test_page_parsing_jobs_retain_records_with_oversized_values(
    spark, oversized_dir, name, column, expected
):
    assert values(all_jobs()[name](spark, oversized_dir), column) == expected


def test_oversized_value_encoding_does_not_repair_malformed_json(spark):
    malformed = [
        "[" * 1100 + "]" * 1099,
        "[" + "0" * 1100 + "]",
        '["open',
        "[" * 300 + '"' + "]" * 300,
    ]
    invalid_df = spark.createDataFrame([(text,) for text in malformed], "text STRING")
    assert (
        values(
            invalid_df.select(
                F.isnull(F.try_parse_json(shielded("text"))).alias("fails")
            ),
            "fails",
        )
        == [True] * 4
    )
    valid_df = spark.createDataFrame(
        [(f"[ {OVERSIZED_JSON_VALUES[2]} , 1e5, {OVERSIZED_JSON_VALUES[2]}]",)],
        "text STRING",
    )
    assert (
        valid_df.select(compact(shielded("text"))).first()[0]
        == f"[{OVERSIZED_JSON_VALUES[2]},1e5,{OVERSIZED_JSON_VALUES[2]}]"
    )


def test_scientific_notation_is_parsed_without_precision_loss(spark, given):
    body = '{"results":[{"id":9.007199254740993e15,"total_amount":1.23456789012345678e15,"paid_amount":1e400}]}'
    orders = orders_flatten(spark, given(order_pages=[page(1, body=body)]))
    expected = [(9007199254740993, Decimal("1234567890123456.7800"), None)]
    assert values(orders, "order_id", "total_amount", "paid_amount") == expected


def test_body_with_trailing_content_is_unparsable(spark, given):
    bodies = [
        '{"results":[{"id":1}]},"paging":{"total":1}',
        '{"results":[{"id":1}]},{}',
        '{"results":[{"id":1}]}],[',
    ]
    assert orders_flatten(
        spark, given(order_pages=[page(n, body=body) for n, body in enumerate(bodies)])
    ).isEmpty()


def test_array_or_object_read_as_text_returns_compact_json(spark, given):
    titles = [["😀"], '["\\uD83D\\uDE00"]', {"b": "😀", "a": 1}]
    lines = [{"item_id": "A", "title": title} for title in titles]
    items_df = order_items_explode(
        spark, given(order_pages=[page(1, {"id": 1, "order_items": lines})])
    )
    assert values(items_df, "line_pos", "title") == [
        (0, '["😀"]'),
        (1, titles[1]),
        (2, '{"b":"😀","a":1}'),
    ]

    base_response = {"step": "periods", "received_at": at(0), "http_status": 200}
    bodies = [[{"key": titles[2]}], {"data": [7, {"key": "", "id": titles[2]}]}]
    responses = [
        base_response
        | {"response_id": n, "report_id": n, "body": json.dumps(bodies[n])}
        for n in (0, 1)
    ]
    latest_periods_df = billing_latest_period(spark, given(report_responses=responses))
    assert values(latest_periods_df, "period_key") == ['{"b":"😀","a":1}'] * 2
