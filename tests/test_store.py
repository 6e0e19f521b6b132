"""Tests that publishing is atomic and upserts rewrite only the affected files."""

import pytest

from salesflow.operators.upsert import with_version_stamps
from salesflow.session import configured, get_shared_folder
from salesflow.sources.folders import Folder, scratch
from salesflow.sources.ledger import UpsertTable
from salesflow.sources.store import Store
from tests.support import values


def test_failed_table_write_aborts_entire_publish(spark, out_dir):
    Store(spark, out_dir).publish({"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('boom')) AS id")
    with pytest.raises(Exception, match="boom"):
        Store(spark, out_dir).publish(
            {"a": spark.range(5), "b": failing_df}, progress=1
        )
    store = Store(spark, out_dir)
    assert (store.tables, store.notes, values(store.read("a"), "id")) == (
        ["a"],
        {},
        [0],
    )


def test_previous_versions_remain_readable(spark, out_dir):
    for i in range(6):
        Store(spark, out_dir).publish({"a": spark.range(i + 1)})
    assert Store(spark, out_dir).version == 6
    assert values(Store(spark, out_dir, version=2).read("a"), "id") == [0, 1]


def test_stale_writer_cannot_commit(spark, out_dir):
    first_writer = Store(spark, out_dir)
    stale_writer = Store(spark, out_dir)
    first_writer.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"a": spark.range(2)})
    assert Store(spark, out_dir).read("a").count() == 1


@pytest.mark.parametrize(
    "key", ["nullif(id, 0)", "nullif(format_string('é%04d', id), 'é0000')"]
)
def test_upsert_respects_version_order_and_rewrites_only_affected_files(
    spark, out_dir, key
):
    upsert_table = UpsertTable("t", ["key"], ["born"])
    store = Store(spark, out_dir)

    def build_records(ids_df, version):
        return ids_df.selectExpr(
            f"{key} key", "id", f"{version} born", f"{version} seen"
        )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.publish(
            upsert_table.seed(store, build_records(spark.range(0, 800, 2), -1))
        )
    initial_parts = set(store.parts("t"))
    for version in (3, 1, 4, 2):
        changes_df = build_records(
            spark.range(1000).where("id IN (0, 1, 450, 999)"), version
        )
        store.publish(
            upsert_table.add(store, with_version_stamps(changes_df, serial="seen"))
        )
    assert len(initial_parts) == 8 and len(initial_parts - set(store.parts("t"))) == 2
    df = upsert_table.read(store)
    assert values(df.where("seen > 0"), "id", "born", "seen") == [
        (0, -1, 4),
        (1, 1, 4),
        (450, -1, 4),
        (999, 1, 4),
    ]
    assert values(df, "id") == sorted([*range(0, 800, 2), 1, 999])
    assert (
        len(
            upsert_table.lookup(store, build_records(spark.range(2, 3), 0)).inputFiles()
        )
        == 1
    )


def test_scratch_tables_use_shared_folder_and_are_cleaned_up_on_error(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_entries = shared_folder.names()
    with pytest.raises(KeyError), scratch(spark) as materialize:
        assert (
            spark.conf.get("spark.checkpoint.dir")
            in materialize(spark.range(3)).inputFiles()[0]
        )
        raise KeyError
    assert shared_folder.names() == initial_entries
