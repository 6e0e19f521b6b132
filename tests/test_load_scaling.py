"""Test how loads partition their work, which determines runtime and memory usage at scale."""

import threading

import pytest

from salesflow.operators.upsert import with_version_stamps
from salesflow.session import configured
from salesflow.sources.database import Database, KeyedTable, upsert_in_transactions
from salesflow.sources.folders import Folder, materialize
from salesflow.sources.ledger import ORDERS
from salesflow.sources.store import Store
from salesflow.sources.tables import read_for_parsing
from tests.support import at, page, values


def capture_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_transactional_upsert_streams_whole_runs_without_sorting(
    spark, tmp_path, capsys
):
    database = Database.sqlite(str(tmp_path / "a.db"), connections=2)
    plans = []
    database.execute(
        "CREATE TABLE t (id INTEGER PRIMARY KEY CHECK (id != 250), first_stamp, last_stamp)"
    )
    df = spark.range(1000).selectExpr(
        "id", "id div 500 AS run", "id % 500 div 100 AS batch"
    )
    table = KeyedTable(database, "t", df.select("id").schema, "id")

    def capture_plan_and_materialize(step_df):
        plans.append(capture_query_plan(step_df, capsys))
        return materialize(step_df)

    with configured(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": "30",
            "spark.sql.files.maxPartitionBytes": "500",
        },
    ):
        uncommitted_df = upsert_in_transactions(
            [(table, df)], "run", "batch", capture_plan_and_materialize
        )
    assert values(uncommitted_df, "run", "batch") == [(0, 2), (0, 3), (0, 4)]
    assert values(table.read(df), "id") == [*range(200), *range(500, 1000)]
    assert "MapInArrow" in plans[-1] and "Sort" not in plans[-1]


def test_parsing_partition_count_is_multiple_of_core_count(spark, given, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(Folder, "size", lambda _: (cores + 1) * (64 << 20))
    num_partitions = read_for_parsing(
        spark, given(order_pages=[page(1)]), "order_pages"
    ).rdd.getNumPartitions()
    assert num_partitions > cores and num_partitions % cores == 0


@pytest.mark.parametrize("keys, shuffles", [(1000, 1), (1, 2)])
def test_payloads_are_shuffled_once_unless_keys_are_skewed(
    spark, capsys, keys, shuffles
):
    versions = spark.range(2000).selectExpr(
        f"id % {keys} AS order_id", "id AS buyer_id", "id AS seen"
    )
    merged = ORDERS.add(Store(spark), with_version_stamps(versions, serial="seen"))[
        "orders"
    ]().rows
    assert capture_query_plan(merged, capsys).count("Exchange") == shuffles
    assert values(merged, "buyer_id", "seen") == [
        (key, 2000 - keys + key) for key in range(keys)
    ]


def test_failed_initial_load_raises_and_is_not_marked_complete(spark, tmp_path):
    database = Database.sqlite(str(tmp_path / "a.db"))
    df = spark.range(3)
    database.execute(
        "CREATE TABLE t (id INTEGER PRIMARY KEY CHECK (id != 2), first_stamp, last_stamp)"
    )
    with pytest.raises(Exception, match="CHECK constraint"):
        KeyedTable(database, "t", df.schema, "id").filled_once(df)
    assert database.execute("SELECT * FROM filled_tables") == []
