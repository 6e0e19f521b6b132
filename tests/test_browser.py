"""Test catalog browsing, CSV exports and the CLI."""

import csv
from pathlib import Path

import pytest

from salesflow.__main__ import main
from salesflow.plans.browser.overview import catalog_health, describe_schema
from salesflow.plans.browser.pages import table_csv_export, table_page_export
from salesflow.session import get_shared_folder
from salesflow.sources import catalog
from salesflow.sources.csv_files import read_csv, write_csv
from salesflow.sources.folders import Folder
from tests.support import values


@pytest.fixture(autouse=True, scope="module")
def leave_staging_as_it_was(spark):
    yield
    spark.sql("DROP VIEW IF EXISTS staging.numbers")
    spark.sql("DROP TABLE IF EXISTS staging.posts")


def test_export_rerun_overwrites_previous_output(spark, odd_dir, empty_dir, out_dir):
    for job in (table_page_export, table_csv_export):
        assert not job(spark, odd_dir, out_dir).isEmpty()
        assert job(spark, empty_dir, out_dir).isEmpty()
    assert (
        Path(out_dir, "marketplace.stored_orders.page3.csv").read_text().count("\n")
        == 1
    )


def test_deep_pagination_leaves_no_table_copy_on_disk(spark, large_sample_dir, out_dir):
    shared_folder = Folder(spark, get_shared_folder(spark))
    size_before = shared_folder.size()
    assert values(
        table_page_export(spark, large_sample_dir, out_dir, page=101), "row_no"
    ) == [*range(5001, 5051)]
    assert shared_folder.size() - size_before < 100_000


def test_pages_do_not_overlap_when_sort_keys_tie(spark, empty_dir):
    catalog.ensure_schema(spark, "staging")
    spark.sql(
        "CREATE OR REPLACE VIEW staging.numbers AS SELECT 1.5D AS tie, id DIV 2 AS n FROM range(6)"
    )
    request = {"schema": "staging", "table": "numbers", "page_size": 3}
    pages = [
        values(table_page_export(spark, empty_dir, **request, page=page), "n")
        for page in (1, 2)
    ]
    assert sorted(pages[0] + pages[1]) == [0, 0, 1, 1, 2, 2]


def test_cli_lists_schema_without_modifying_it(spark, capsys):
    catalog.ensure_schema(spark, "staging")
    spark.sql("CREATE OR REPLACE VIEW staging.numbers AS SELECT 1 AS lonely")
    objects_before = catalog.list_objects(spark, "staging")
    main(["list_schema", "staging", "--show", "100"])
    assert (
        "lonely" in capsys.readouterr().out
        and catalog.list_objects(spark, "staging") == objects_before
    )


def test_page_is_exported_in_order_as_single_file(spark, odd_dir, out_dir):
    page = table_page_export(spark, odd_dir, out_dir, page=2, page_size=40)
    (file,) = Path(out_dir).glob("[!.]*")
    assert file.name == "marketplace.stored_orders.page2.csv"
    with file.open(encoding="utf-8", newline="") as stream:
        rows = list(csv.DictReader(stream))
    assert list(rows[0]) == page.columns[1:]
    exported = [
        (n, int(row["order_id"]), row["raw_json"])
        for n, row in enumerate(rows, start=41)
    ]
    assert exported == values(page, "row_no", "order_id", "coalesce(raw_json, '')")


def test_out_of_range_page_exports_only_header(spark, odd_dir, out_dir):
    assert table_page_export(spark, odd_dir, out_dir, page=9000).isEmpty()
    (file,) = Path(out_dir).glob("*.csv")
    assert (
        file.read_text().startswith("order_id,") and file.read_text().count("\n") == 1
    )


def test_view_with_dotted_column_name_can_be_browsed(spark, empty_dir):
    catalog.ensure_schema(spark, "staging")
    spark.sql(
        "CREATE OR REPLACE VIEW staging.numbers AS SELECT 9 - id AS `a.b` FROM range(10)"
    )
    request = {"schema": "staging", "table": "numbers", "page": 2, "page_size": 3}
    assert values(table_page_export(spark, empty_dir, **request), "`a.b`") == [3, 4, 5]
    assert values(
        table_page_export(spark, empty_dir, **request, sort_by="-a.b"), "`a.b`"
    ) == [4, 5, 6]


def test_jdbc_table_can_be_browsed(spark, empty_dir, tmp_path):
    # Derby is bundled with Spark and runs in-process.
    spark.sql(
        f"SELECT reflect('java.lang.System', 'setProperty', 'derby.system.home', '{tmp_path}')"
    ).first()
    jdbc_options = {"url": "jdbc:derby:memory:shop;create=true", "dbtable": "posts"}
    spark.range(10).write.format("jdbc").options(**jdbc_options).save()
    catalog.ensure_schema(spark, "staging")
    spark.catalog.createTable("staging.posts", source="jdbc", **jdbc_options)
    page = table_page_export(
        spark, empty_dir, schema="staging", table="posts", page=2, page_size=4
    )
    assert values(page, "id") == [4, 5, 6, 7]


@pytest.mark.parametrize(
    "asked",
    [
        {"schema": "default"},
        {"schema": "CORE"},
        {"page": 0},
        {"page_size": 0},
        {"page_size": 5001},
    ]
    + [{"table": name} for name in ("a-b", "a`; DROP", "stored_orders\n", "é", "")],
)
def test_invalid_requests_are_rejected(spark, empty_dir, asked):
    with pytest.raises(ValueError):
        table_page_export(spark, empty_dir, **asked)


def test_health_check_reports_missing_schema(spark, odd_dir):
    health = catalog_health(spark, odd_dir)
    assert values(health, "schema_name", "visible", "required", "missing") == [
        ("active_campaign", False, True, True),
        ("core", True, False, False),
        ("marketplace", True, False, False),
        ("staging", True, False, False),
        ("wordpress", True, True, False),
    ]
    (session_info,) = set(values(health, "engine_version", "checked_at", "user_name"))
    assert None not in session_info and session_info[0].startswith(spark.version)


def test_listing_skips_temp_views_and_registration_preserves_managed_tables(
    spark, empty_dir
):
    catalog.ensure_schema(spark, "wordpress")
    spark.range(1).createOrReplaceTempView("passing")
    assert describe_schema(spark, "wordpress").isEmpty()
    spark.range(2).write.saveAsTable("wordpress.stored_sellers")
    with pytest.raises(ValueError):
        catalog.register_external_table(spark, empty_dir, "wordpress", "stored_sellers")
    tables_df = describe_schema(spark, "wordpress").drop("columns")
    assert values(tables_df, *tables_df.columns) == [
        ("stored_sellers", "BASE TABLE", 1, 2)
    ]


def test_csv_round_trip_preserves_edge_case_strings(spark, out_dir):
    fragments = [
        "",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "null",
        "a",
    ]
    texts = [
        None,
        "x" * 2_000_000,
        *(a + b + c for a in fragments for b in fragments for c in fragments),
    ]
    df = spark.createDataFrame(
        [(t, n, t) for n, t in enumerate(texts)], "a STRING, n INT, b STRING"
    )
    write_csv(df, Folder(spark, out_dir))
    actual = values(read_csv(spark, out_dir, df.schema), "n", "a", "b")
    assert [row for row in actual if row[1:] != (texts[row[0]],) * 2] == []
    assert len(actual) == len(texts)
