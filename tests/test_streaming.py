"""Streaming tests on append-only logs: late data, duplicates across micro-batches, and batch replay."""

import os
import time
from pathlib import Path

import pytest

from salesflow.jobs import all_jobs
from salesflow.schemas import SCHEMAS
from salesflow.sources.store import Store
from salesflow.streaming.logs import run_available_now, read_file_stream
from salesflow.streaming.monitoring import stream_response_windows
from salesflow.streaming.orders import (
    stream_items_upsert,
    stream_orders_upsert,
    stream_sales_totals,
)
from tests.brute_force import EXPECTED, Tables
from tests.support import assert_same_rows, page, values, write_table

STREAM_SOURCES_BY_JOB = {
    "stream_orders_upsert": ["order_pages"],
    "stream_items_upsert": ["order_pages"],
    "stream_sales_totals": ["order_pages"],
    "stream_detail_match": ["order_pages", "order_details"],
    "stream_response_windows": ["order_pages", "order_details"],
    "stream_state_redemption": ["auth_events"],
    "stream_report_status": ["report_responses"],
}
STATIC_TABLES = {"stored_orders", "stored_items", "stored_states", "order_details"}


def write_input_files(data_dir, file_name, days_old=0, **tables):
    for name, rows in tables.items():
        path = f"{data_dir}/{name}.parquet/{file_name}.parquet"
        write_table(path, name, rows)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
    return str(data_dir)


def build_order(amount, day="2025-12-01", status="paid"):
    return {"id": 1, "status": status, "total_amount": amount, "date_created": day}


@pytest.mark.parametrize("name", STREAM_SOURCES_BY_JOB)
def test_handles_late_and_duplicate_rows_in_year_old_file(
    spark, odd_dir, tmp_path, out_dir, name
):
    tables = Tables(odd_dir)
    data_dir = tmp_path / "in"
    write_input_files(
        data_dir,
        "all",
        **{
            table: getattr(tables, table)
            for table in STATIC_TABLES - {*STREAM_SOURCES_BY_JOB[name]}
        },
    )
    rows_by_source = {
        source: getattr(tables, source) for source in STREAM_SOURCES_BY_JOB[name]
    }
    newer_batch = {
        source: rows[len(rows) // 3 :] for source, rows in rows_by_source.items()
    }
    older_batch = {
        source: rows[: len(rows) // 2] for source, rows in rows_by_source.items()
    }
    for i, batch in enumerate([newer_batch, older_batch]):
        result_df = all_jobs()[name](
            spark,
            write_input_files(data_dir, i, 365 * i, **batch),
            out_dir,
            in_place=True,
        )
        assert_same_rows(result_df, EXPECTED[name](Tables(data_dir)))
    assert not list(Path(out_dir).glob("checkpoints/*/state"))


@pytest.mark.parametrize("job", [stream_sales_totals, stream_response_windows])
def test_batch_replay_is_idempotent(spark, tmp_path, out_dir, job):
    pages = [page(1, build_order(5))]
    data_dir = write_input_files(
        tmp_path / "in", "a", order_pages=pages, order_details=[], stored_orders=[]
    )
    initial_rows = job(spark, data_dir, out_dir, in_place=True).collect()
    version = Store(spark, out_dir).version
    # Simulate a crash after the store commit but before Spark's checkpoint commit.
    for commit_file in Path(out_dir).glob("checkpoints/*/commits/*"):
        commit_file.unlink()
    assert job(spark, data_dir, out_dir, in_place=True).collect() == initial_rows
    assert Store(spark, out_dir).version == version
    write_input_files(data_dir, "b", order_pages=[*pages, page(2, build_order(6))])
    expected = EXPECTED[job.__name__](Tables(data_dir))
    assert_same_rows(job(spark, data_dir, out_dir, in_place=True), expected)


def test_sales_totals_reflect_order_date_change_and_cancellation(
    spark, tmp_path, out_dir
):
    order_versions = [
        build_order(5),
        build_order(7, "2025-12-02"),
        build_order(7, "2025-12-02", "cancelled"),
    ]
    snapshots = []
    for i, order in enumerate(order_versions):
        data_dir = write_input_files(
            tmp_path / "in", i, order_pages=[page(i, order)], stored_orders=[]
        )
        totals_df = stream_sales_totals(spark, data_dir, out_dir, in_place=True)
        snapshots.append(values(totals_df, "day(day)", "sale_count", "revenue"))
    assert snapshots == [[(1, 1, 5)], [(2, 1, 7)], []]


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    for i in range(5):
        write_input_files(tmp_path, i, order_pages=[page(i)])
    folder = tmp_path / "order_pages.parquet"
    row_counts = []
    pages_df = read_file_stream(
        spark,
        str(folder),
        SCHEMAS["order_pages"],
        int(2.5 * (folder / "1.parquet").stat().st_size),
    )
    writer = pages_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: row_counts.append(batch_df.count()))
    )
    assert row_counts == [2, 2, 1]
