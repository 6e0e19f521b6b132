"""Helpers to load and query the input tables as lists of dicts."""

from collections import defaultdict

import pyarrow.parquet as pq

EXPECTED = {}

_TIME_COLUMNS = {
    "sync_runs": "started_at",
    "order_pages": "fetched_at",
    "order_details": "fetched_at",
    "stored_items": "synced_at",
    "auth_events": "event_at",
    "token_requests": "requested_at",
    "report_responses": "received_at",
}


def expects(function):
    EXPECTED[function.__name__] = function
    return function


class Tables:
    """Expose the input tables as attributes.

    Each access returns a fresh copy, deduplicated by key (the first column) and
    sorted by the table's time column, if one is configured, then by key.
    """

    def __init__(self, data_dir):
        self._data_dir = data_dir

    def schema(self, name):
        return pq.ParquetDataset(f"{self._data_dir}/{name}.parquet").schema

    def __getattr__(self, name):
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        key_column = table.column_names[0]
        rows = {row[key_column]: row for row in table.to_pylist()}.values()
        return sorted(
            rows,
            key=lambda row: (row[_TIME_COLUMNS.get(name, key_column)], row[key_column]),
        )


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[get_column_values(row, *key_columns)].append(row)
    return groups


def index_by_key(rows, *key_columns):
    """Map each key to the last row with that key."""
    return {get_column_values(row, *key_columns): row for row in rows}


def get_column_values(row, *columns):
    return (
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
    )


def select_columns(row, *columns):
    return {name: row[name] for name in columns}


def get_first_matching_label(default_label=None, **conditions):
    return next(
        (label for label, matches in conditions.items() if matches), default_label
    )
