"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from salesflow.jobs import all_jobs
from salesflow.plans.models.cancellations import score, train
from salesflow.session import configured
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table
from tests.support import at, page

JOBS = all_jobs()
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000
# Plan fragments that identify the parse that splits a page into records, and the fallback used when it fails.
PAGE_SPLIT_MARKER = "StructType(StructField(results,ArrayType(StringType"
FALLBACK_PARSE_MARKER = "THEN from_json(StructField(results,ArrayType(StringType"


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables, and disable AQE to keep the initial plan."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def explain(capsys):
    def capture_query_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_query_plan


@pytest.mark.parametrize(
    "name",
    [
        "orders_flatten",
        "order_items_explode",
        "cast_failure_report",
        "run_load_audit",
        "commit_batches",
    ],
)
def test_pages_are_parsed_once_by_compiled_code(spark, sample_dir, explain, name):
    result_df = JOBS[name](spark, sample_dir)
    plan = explain(result_df)
    assert (plan.count(PAGE_SPLIT_MARKER), plan.count(FALLBACK_PARSE_MARKER)) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "auth_funnel",
        "billing_latest_period",
        "listing_price_history",
        "order_total_reconciliation",
        "report_poll_status",
        "rolling_week_sales",
        "seller_sync_health",
        "sync_coverage_gaps",
        "top_listings",
    ],
)
def test_reports_prune_large_columns_and_stay_distributed(
    spark, sample_dir, explain, name
):
    plan = explain(JOBS[name](spark, sample_dir))
    assert not re.search(
        "raw_json|file_bytes|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_conflict_report_does_not_scan_or_shuffle_raw_json(spark, sample_dir, explain):
    plan = explain(JOBS["insert_only_conflicts"](spark, sample_dir))
    scans_and_shuffles = re.findall(r"ReadSchema: .*|Exchange\nInput .*", plan)
    assert len(scans_and_shuffles) >= 3 and "raw_json" not in str(scans_and_shuffles)
    assert not re.search(
        "file_bytes|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("table_seek_page", r"PushedFilters: .*GreaterThan\(last_updated"),
        ("table_seek_page", "TakeOrderedAndProject"),
        ("report_poll_status", r"PushedFilters: .*EqualTo\(step,status\)"),
        ("report_poll_status", "ReusedExchange"),
        ("top_listings", r"row_number\(\), 10, Partial"),
    ],
)
def test_plan_optimizations_reduce_shuffled_data(
    spark, sample_dir, explain, name, expected
):
    assert re.search(expected, explain(JOBS[name](spark, sample_dir)))


def test_streaming_output_is_read_without_shuffle(spark, given, explain):
    orders_df = JOBS["stream_orders_upsert"](
        spark, given(order_pages=[page(n, {"id": n % 2}) for n in range(6)])
    )
    assert "Exchange" not in explain(orders_df)


def test_risk_scoring_shuffles_only_on_high_cardinality_features(spark, given, explain):
    rows = [
        {
            "order_id": n,
            "buyer_id": n,
            "status": "cancelled" if n % 7 else "paid",
            "date_created": at(n),
        }
        for n in range(5000)
    ]
    store = Store(spark)
    orders_df = read_table(spark, given(stored_orders=rows), "stored_orders")
    train(store, orders_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert set(
            re.findall(r"hashpartitioning\((\w+)", explain(score(store, orders_df)))
        ) == {"buyer"}
