"""Parse JSON payloads whose fields may have any type, and cast their values.

A *value* is a VARIANT, which preserves its JSON type. A value is *empty* if it is missing, null,
false, 0, "", [] or {}.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column, bind
from salesflow.functions.oversized import shielded
from salesflow.functions.text import to_decimal, to_integer

# Empty values as serialized by Spark.
EMPTY_JSON = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Spark's parsers stop after the first value. This envelope makes them detect trailing content.
_ENVELOPE = ('{"w":[[[', "]]]}")
_STRICT_SYNTAX = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_value(text: ColumnOrName) -> Column:
    """Parse JSON text as a VARIANT, returning null if parsing fails."""
    lists = F.try_variant_get(
        F.try_parse_json(_wrap_in_envelope(text)), "$.w", "array<array<array<variant>>>"
    )
    return bind(lists, _unwrap_envelope)


def parse_oversized_value(column_name: str) -> Column:
    """Parse a JSON column as a VARIANT, leaving any oversized values encoded by ``shielded``."""
    return F.coalesce(parse_value(column_name), parse_value(shielded(column_name)))


def parse_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON text with a schema, returning null on a parse error or any schema mismatch."""
    envelope = F.from_json(
        _wrap_in_envelope(text),
        f"w ARRAY<ARRAY<ARRAY<{schema}>>>, corrupt STRING",
        _STRICT_SYNTAX,
    )
    return bind(
        envelope,
        lambda parsed: F.when(
            F.isnull(parsed["corrupt"]), _unwrap_envelope(parsed["w"])
        ),
    )


def parse(column_name: str, schema: str) -> Column:
    """Parse a JSON column with a schema, setting only the mismatched fields to null.

    Only rows with a schema mismatch or an oversized value use the much slower VARIANT fallback.
    """
    return F.coalesce(
        parse_strict(column_name, schema),
        cast_value(parse_oversized_value(column_name), schema),
    )


def cast_value(value: ColumnOrName, schema: str) -> Column:
    """Cast a value to the given schema, returning null if the types are incompatible."""
    return as_column(value).try_cast(schema)


def get_member(value: ColumnOrName, path: str, schema: str = "variant") -> Column:
    """Return the field at a path such as ``buyer.id``, or null if it is missing or its parent is not an object."""
    return F.try_variant_get(value, f"$.{path}", schema)


def is_null(value: ColumnOrName) -> Column:
    """Check whether the value is missing or JSON null."""
    return F.isnull(value) | F.is_variant_null(value)


def is_empty(value: ColumnOrName) -> Column:
    """Check whether the value is empty, as defined in the module docstring."""
    return is_empty_json(F.to_json(value))


def is_empty_json(text: ColumnOrName) -> Column:
    """Check whether compact JSON text represents an empty value."""
    return F.coalesce(text, F.lit("null")).isin(*EMPTY_JSON)


def is_string(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON string."""
    return F.equal_null(F.schema_of_variant(value), F.lit("STRING"))


def is_object(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON object."""
    return F.isnotnull(cast_value(value, "struct<>"))


def has_members(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON object with at least one field."""
    return F.coalesce(F.size(cast_value(value, "map<string, variant>")), F.lit(0)) > 0


def first_non_empty(*values: Column) -> Column:
    """Return the first non-empty value, or the last value if all are empty."""
    return F.coalesce(
        *(F.when(~is_empty(value), value) for value in values[:-1]), values[-1]
    )


def as_text(value: ColumnOrName) -> Column:
    """Return strings and nulls unchanged, and serialize other values as compact JSON."""
    return cast_value(value, "string")


def as_string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(is_string(value), as_text(value))


def as_integer(value: ColumnOrName) -> Column:
    """Cast a number (truncated toward zero), boolean (1 or 0) or integer string to BIGINT; otherwise null."""
    parsed_integer = to_integer(as_text(value))
    return F.when(is_string(value), parsed_integer).otherwise(
        cast_value(value, "bigint")
    )


def as_amount(value: ColumnOrName) -> Column:
    """Cast a number or numeric string to ``MONEY``, rounding from its decimal text; otherwise null."""
    return to_decimal(as_text(value))


def is_failed_cast(value: ColumnOrName, converted: ColumnOrName) -> Column:
    """Check whether casting a non-null value produced null."""
    return F.isnull(converted) & ~is_null(value)


def _wrap_in_envelope(text: ColumnOrName) -> Column:
    return F.concat(F.lit(_ENVELOPE[0]), text, F.lit(_ENVELOPE[1]))


def _unwrap_envelope(lists: Column) -> Column:
    """Return the value inside the envelope, or null if the input contained more than one."""
    middle = F.get(lists, 0)
    inner = F.get(middle, 0)
    has_single_value = (
        (F.size(lists) == 1) & (F.size(middle) == 1) & (F.size(inner) == 1)
    )
    return F.when(has_single_value, F.get(inner, 0))
