"""Test helpers for writing small input tables and comparing results."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.schemas import SCHEMAS

START = datetime(2025, 12, 1)
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def at(seconds):
    return START + timedelta(seconds=seconds)


def write_table(path, table_name, rows):
    """Write dict rows to one Parquet file using the table's schema; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            f"{data_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def page(page_id, *orders, seconds=None, total=None, **overrides):
    """Build an ``order_pages`` row; ``fetched_at`` defaults to ``page_id`` seconds after ``START``."""
    return {
        "page_id": page_id,
        "run_id": 1,
        "seller_id": 7,
        "page_offset": 0,
        "fetched_at": at(page_id if seconds is None else seconds),
        "http_status": 200,
        "body": json.dumps(
            {"results": orders, "paging": {"total": total or len(orders)}}
        ),
        **overrides,
    }


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    aliases = [f"c{i}" for i in range(len(columns))]
    rows = df.selectExpr(*columns).toDF(*aliases).orderBy(*aliases).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def assert_declared_columns(df, job_name):
    """Compare names, order and types with the job's line in ``result_columns.txt``."""
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        == RESULT_COLUMNS[job_name]
    )


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches the expected dicts, ignoring row order and JSON number formatting."""

    def count_normalized_rows(rows):
        return Counter(
            tuple(_normalize_value(name, row[name]) for name in df.columns)
            for row in rows
        )

    actual_counts = count_normalized_rows(row.asDict() for row in df.collect())
    expected_counts = count_normalized_rows(expected)
    extra_rows = list(actual_counts - expected_counts)
    missing_rows = list(expected_counts - actual_counts)
    assert not extra_rows and not missing_rows, (
        f"{df.columns}\n{len(extra_rows)} surplus: {sorted(extra_rows, key=repr)[:3]}"
        f"\n{len(missing_rows)} lacking: {sorted(missing_rows, key=repr)[:3]}"
    )


def _normalize_value(column_name, value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    # JSON key order must be preserved in the archive, but may differ in the raw records.
    container_type = {"raw_json": tuple, "record_json": frozenset}.get(column_name)
    if container_type and value:
        try:
            return _to_hashable(json.loads(value, parse_float=Decimal), container_type)
        except ValueError:
            return value
    return value


def _to_hashable(value, container_type):
    if isinstance(value, dict):
        return "object", container_type(
            (key, _to_hashable(child, container_type)) for key, child in value.items()
        )
    if isinstance(value, list):
        return "list", tuple(_to_hashable(element, container_type) for element in value)
    return repr(value) if isinstance(value, (bool, str)) else value
