"""Profile the field paths and types of arbitrarily nested JSON documents.

Most documents share a structure, so Spark first groups them by skeleton (the JSON with values masked).
Built-in functions cannot recurse, so the paths are listed by a Python traversal, once per skeleton.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.session import register_module_by_value

register_module_by_value(__name__)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SCHEMA = """
    path STRING, json_type STRING, occurrences BIGINT, records BIGINT,
    first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"""


def profile_json(df: DataFrame, json_col: str, time_col: str) -> DataFrame:
    """Return counts and first/last seen times per path (e.g. ``$.items[].id``) and type in compact JSON."""
    return (
        df.groupBy(_mask_values(json_col).alias("skeleton"))
        .agg(
            F.count("*").alias("records"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
        .mapInArrow(_profile_batches, _SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _mask_values(json_col: str) -> Column:
    """Replace numeric field values with 0 and string field values with "0" in compact JSON.

    A quote after a letter can only close a string, so a match never starts inside one.
    """
    scalar_field_pattern = r'":(?<=\w":)(?:(")(?:[^"\\]++|\\.)*+"|[\d-][\d.eE+-]*+)'
    return F.regexp_replace(json_col, scalar_field_pattern, r'":$1\0$1')


def _count_paths(document: str) -> Counter[tuple[str, str]]:
    nodes = [("$", json.loads(document, parse_int=float))]
    for path, value in nodes:
        if isinstance(value, dict):
            nodes += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            nodes += [(f"{path}[]", element) for element in value]
    return Counter((path, _JSON_TYPES[type(value)]) for path, value in nodes)


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch.to_pylist():
            rows = [
                {
                    "path": path,
                    "json_type": json_type,
                    "occurrences": count * group["records"],
                    **group,
                }
                for (path, json_type), count in _count_paths(
                    group.pop("skeleton")
                ).items()
            ]
            yield pa.RecordBatch.from_pylist(rows)
