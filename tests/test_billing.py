"""Test the files and tables written by the billing jobs."""

import hashlib
from pathlib import Path

import pytest

from salesflow.plans.billing.charges import billing_charges_load
from salesflow.plans.billing.reports import (
    billing_report_landing,
    report_folder_scan,
    report_path,
)
from salesflow.sources.files import write_files
from salesflow.sources.folders import Folder
from salesflow.sources.store import Store
from tests.brute_force import EXPECTED, Tables
from tests.brute_force.billing import CSV_HEADER
from tests.support import at, values


def build_completed_run_responses(report_id, period_key, content):
    bodies = {"periods": f'[{{"key":"{period_key}"}}]', "create": '{"id":"../f"}'}
    bodies |= {"status": '{"status":"ready"}', "download": None}
    common = {"report_id": report_id, "received_at": at(0), "http_status": 200}
    return [
        common
        | {
            "response_id": report_id * 10 + n,
            "step": step,
            "body": body,
            "file_bytes": content,
        }
        for n, (step, body) in enumerate(bodies.items())
    ]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_landed_files_match_downloads_and_are_unchanged_on_rerun(
    spark, sample_dir, out_dir
):
    folder = Path(out_dir, "report_files")
    manifest = sorted(billing_report_landing(spark, sample_dir, out_dir).collect())
    mtimes = get_file_mtimes(folder)
    assert {path.name: path.read_bytes() for path in mtimes} == {
        run["file_name"]: run["file"]["file_bytes"] or b""
        for run in EXPECTED["billing_report_landing"](Tables(sample_dir))
    }
    assert (
        sorted(billing_report_landing(spark, sample_dir, out_dir).collect()) == manifest
    )
    assert get_file_mtimes(folder) == mtimes


def test_files_with_duplicate_or_overlong_names_are_all_written(spark, given, out_dir):
    keys = {1: "k", 2: "k", 3: "é" * 200}
    data_dir = given(
        report_runs=[
            {"report_id": n, "seller_id": 7, "started_at": at(0)} for n in keys
        ],
        report_responses=[
            row
            for n in keys
            for row in build_completed_run_responses(n, keys[n], bytes([n]))
        ],
    )
    manifest = billing_report_landing(spark, data_dir, out_dir)
    paths = values(manifest.withColumn("path", report_path()), "report_id", "path")
    contents = [Path(out_dir, "report_files", path).read_bytes() for _, path in paths]
    assert contents == [b"\1", b"\2", b"\3"]


@pytest.mark.parametrize("path", ["../escaped", "/escaped", "a/../../escaped"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    files = spark.createDataFrame([(path, b"x")], "path STRING, content BINARY")
    with pytest.raises(Exception, match="not a path inside the folder"):
        write_files(files, Folder(spark, tmp_path / "inside")).collect()
    assert not get_file_mtimes(tmp_path)


def test_folder_scan_finds_empty_hidden_and_nested_files(spark, empty_dir, tmp_path):
    contents = {"a.gz": b"x", "_b": b"", "deep/er/c": b"x"}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    inventory = report_folder_scan(spark, empty_dir, report_dir=str(tmp_path))
    assert values(inventory, "file_name", "size_bytes", "copies") == [
        ("_b", 0, 1),
        ("a.gz", 1, 2),
        ("c", 1, 2),
    ]
    assert values(inventory.where("file_name = 'c'"), "digest") == [
        hashlib.sha256(b"x").hexdigest()
    ]


def test_invalid_charge_rows_are_quarantined_with_source_reference(
    spark, given, out_dir
):
    # The malformed rows are synthetic.
    rows = ["1,,,,,,2,", "x,,,,,,2,", '2,,,,,"a\nb",free,', "Total,2"]
    download = build_completed_run_responses(
        1, "k", "\r\n".join([CSV_HEADER, *rows]).encode()
    )[-1]
    charges = billing_charges_load(
        spark, given(report_responses=[download, download]), out_dir
    )
    assert values(charges, "charge_id", "sightings") == [(1, 1)]
    rejects = Store(spark, out_dir).read("rejected_charge_rows")
    assert values(rejects, "response_id", "row_no", "reason", "bad_row") == [
        (13, 2, "bad_charge_id", rows[1]),
        (13, 3, "bad_amount", rows[2]),
        (13, 4, "field_count", rows[3]),
    ]


def test_row_numbers_are_preserved_across_blocks_of_large_file(spark, given, out_dir):
    rows = [f'{number % 2000},,,,,"a\n""b",{number},' for number in range(2500)]
    download = build_completed_run_responses(
        1, "k", "\n".join([CSV_HEADER, *rows, "", "Total"]).encode()
    )[-1]
    charges = billing_charges_load(spark, given(report_responses=[download]), out_dir)
    assert values(charges, "amount") == list(range(500, 2500))
    assert values(Store(spark, out_dir).read("rejected_charge_rows"), "row_no") == [
        2501,
        2502,
    ]
