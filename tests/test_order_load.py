"""Test order load outputs, reruns and failure handling."""

import json
import sqlite3

import pytest

from salesflow.plans.orders.archive import order_page_scan
from salesflow.plans.orders.lines import item_rejects
from salesflow.plans.orders.strict import orders_strict_load
from salesflow.plans.quality.changes import orders_snapshot_diff
from salesflow.plans.quality.tables import stored_items_dedupe
from salesflow.sources.database import MYSQL, Database, KeyedTable
from salesflow.sources.store import Store
from tests.brute_force import Tables
from tests.support import assert_same_rows, at, page, values, write_table


def order(order_id, *item_ids, **fields):
    return {
        "id": order_id,
        "order_items": [{"item_id": item_id} for item_id in item_ids],
        **fields,
    }


def detail(detail_id, order_id, body, status=200):
    row = {
        "detail_id": detail_id,
        "run_id": 1,
        "order_id": order_id,
        "fetched_at": at(detail_id),
    }
    return row | {"http_status": status, "body": body}


INVALID_VARIATION_ORDER = {
    "id": 9,
    "order_items": [{"item_id": "V", "variation_id": "x"}],
}


def run(run_id, **profile):
    # The access token is a dummy value.
    bundle = json.dumps({"access_token": "made up", "seller_id": 7, "me": profile})
    return {"run_id": run_id, "started_at": at(run_id), "bundle_json": bundle}


def test_non_list_order_items_are_rejected(spark, given):
    data_dir = given(order_pages=[page(1, {"id": 1, "order_items": {"item_id": "A"}})])
    rejects = item_rejects(spark, data_dir)
    assert values(rejects, "line_pos", "item_id", "reason") == [(-1, None, "not_list")]


def test_rolled_back_run_leaves_orders_and_items_unchanged(spark, given, out_dir):
    pages = [
        page(1, order(1, "A", status="paid")),
        page(2, order(1, "B", status="cancelled"), order(2, "C"), run_id=2),
        page(3, INVALID_VARIATION_ORDER, run_id=2),
    ]
    orders_strict_load(spark, given(order_pages=pages), out_dir)
    store = Store(spark, out_dir)
    assert values(store.read("orders"), "order_id", "status") == [(1, "paid")]
    assert values(store.read("items"), "item_id", "raw_json") == [
        ("A", '{"item_id":"A"}')
    ]


def test_invalid_pages_are_quarantined(spark, given, out_dir):
    # The truncated body is synthetic.
    pages = [
        page(1),
        page(2, http_status=429),
        page(3, body='{"results":['),
        page(4, body="{}"),
    ]
    order_page_scan(spark, given(order_pages=pages * 2), out_dir)
    rejects = Store(spark, out_dir).read("rejected_pages")
    expected = [(2, "error_status"), (3, "unparsable"), (4, "no_results_list")]
    assert values(rejects, "page_id", "reason") == expected


def test_previous_snapshot_version_remains_readable(spark, given, out_dir):
    pages = [page(1, order(1, status="paid")), page(2, order(1, status="cancelled"))]
    orders_snapshot_diff(spark, given(order_pages=pages), out_dir, cutoff=at(2))
    snapshots = (
        Store(spark, out_dir, version).read("order_snapshots") for version in (1, 2)
    )
    assert [values(snapshot, "status") for snapshot in snapshots] == [
        ["paid"],
        ["cancelled"],
    ]


def test_item_deduplication_accounts_for_every_input_row(spark, odd_dir, out_dir):
    stored_items_dedupe(spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    combined_df = (
        store.read("repaired_items")
        .drop("removed")
        .unionByName(store.read("removed_items"))
    )
    assert_same_rows(combined_df, Tables(odd_dir).stored_items)


def test_failed_database_batch_rolls_back_and_preserves_earlier_commits(
    spark, tmp_path
):
    database = Database.sqlite(str(tmp_path / "a.db"), connections=1)
    database.execute(
        "CREATE TABLE t (id INTEGER PRIMARY KEY CHECK (id != 250), first_stamp, last_stamp)"
    )
    df = spark.range(400)
    table = KeyedTable(database, "t", df.schema, "id")
    with pytest.raises(Exception, match="CHECK constraint"):
        table.upsert(df, commit_every=100)
    assert values(table.read(df), "id") == list(range(200))


def test_builds_mysql_upsert_and_rejects_unsafe_table_names(spark):
    schema = spark.range(1).selectExpr("id", "1 AS a", "2 AS b").schema
    database = Database.from_url("mysql://someone@db.example/sales")
    assert database.dialect is MYSQL
    assert KeyedTable(
        database, "t", schema, "id", updated=["b"]
    ).upsert_statement() == (
        "INSERT INTO t (id, a, b, first_stamp, last_stamp) VALUES (%s, %s, %s, %s, %s) ON DUPLICATE KEY UPDATE"
        " first_stamp = CASE WHEN VALUES(first_stamp) < first_stamp THEN VALUES(first_stamp) ELSE first_stamp END,"
        " b = CASE WHEN VALUES(last_stamp) >= last_stamp THEN VALUES(b) ELSE b END,"
        " last_stamp = CASE WHEN VALUES(last_stamp) >= last_stamp THEN VALUES(last_stamp) ELSE last_stamp END"
    )
    with pytest.raises(ValueError):
        KeyedTable(database, "t; DROP TABLE u", schema, "id")
