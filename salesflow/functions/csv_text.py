"""Parse CSV text stored in a column. Quoted fields may contain commas, quotes and line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_ROW = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_csv_blocks(text: ColumnOrName, rows_per_block: int) -> Column:
    """Split CSV text into blocks of up to ``rows_per_block`` rows that ``csv_rows`` can parse independently."""
    return F.regexp_extract_all(text, F.lit(rf"\G(?:{_ROW}){{1,{rows_per_block}}}+"), 0)


def csv_rows(text: ColumnOrName) -> Column:
    """Split CSV text into rows, removing the LF or CRLF terminators."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_ROW}"), 1)


def parse_csv_fields(row: ColumnOrName) -> Column:
    """Split a CSV row into unquoted values. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(row, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        F.when(field.isin("", '""'), None)
        .when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
