"""Extract fields from JSON objects stored in a string column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from salesflow.functions import payload
from salesflow.functions.columns import bind, cached_expression, null_as_false, quoted
from salesflow.functions.compact import finish_draft
from salesflow.functions.oversized import (
    NUMBER_TAG,
    is_chunked_string,
    shielded,
    restore_string,
)
from salesflow.functions.text import to_decimal
from salesflow.functions.times import parse_timestamp
from salesflow.operators.nested import with_computed_once

# Values that count as empty unless they were quoted as JSON strings.
_EMPTY_UNLESS_QUOTED = [
    text for text in payload.EMPTY_JSON if text not in ("null", '""')
]


@dataclass(frozen=True)
class JsonObject:
    """The fields to extract from the JSON column ``source``, given as dotted paths such as ``buyer.id``.

    ``parse`` adds them as a struct column called ``name``, which the other methods read from.
    ``numbers`` are parsed as VARIANT, preserving their JSON type and precision. ``texts`` are parsed
    as strings, which is much cheaper but cannot distinguish ``0`` from ``"0"``; the source is
    re-parsed for the few rows where that matters. ``lists`` are parsed as string arrays, to be
    passed as ``drafts`` to ``explode_json_list``.
    """

    source: str
    name: str
    texts: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    lists: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The DDL schema of the parsed struct."""
        paths_by_type = {
            "string": self.texts,
            "variant": self.numbers,
            "array<string>": self.lists,
        }
        return _build_struct_schema(
            {path: dtype for dtype, paths in paths_by_type.items() for path in paths}
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed struct as column ``name``."""
        return with_computed_once(df, **{self.name: self.members()})

    def members(self) -> Column:
        """Return the struct of parsed fields, or null if the source is not a JSON object."""
        return _parse_with_fallback(self)

    def needs_source(self, parsed: Column) -> Column:
        """Check whether a parsed struct is inexact or has a text field whose meaning depends on quoting."""
        depends_on_quotes = F.exists(
            _get_nested_fields(parsed, self.texts),
            lambda text: null_as_false(
                text.isin(_EMPTY_UNLESS_QUOTED) | _is_compact_date(text)
            ),
        )
        return depends_on_quotes | _is_inexact(self, parsed)

    def is_null(self, path: str) -> Column:
        """Check whether the field is missing or JSON null."""
        field = self._member(path)
        return payload.is_null(field) if path in self.numbers else F.isnull(field)

    def filled(self, *paths: str) -> Column:
        """Return the first non-empty text field, or null if all are empty."""
        return F.coalesce(*map(self._unless_empty, paths))

    def text(self, *paths: str) -> Column:
        """Return the first non-empty text field, falling back to the last one."""
        return F.coalesce(*map(self._unless_empty, paths[:-1]), self._member(paths[-1]))

    def time(self, path: str) -> Column:
        """Parse a string field as a UTC timestamp. Return null for any other value."""
        text = self._member(path)
        is_number = F.when(_is_compact_date(text), ~self._is_string(path))
        return F.when(~null_as_false(is_number), parse_timestamp(text))

    def value(self, *paths: str) -> Column:
        """Return the first non-empty ``numbers`` field as a VARIANT, falling back to the last one."""
        return payload.first_non_empty(*map(self._member, paths))

    def integer(self, *paths: str) -> Column:
        """Return ``value(*paths)`` as an integer, or null if it is not a valid integer."""
        return payload.as_integer(self.value(*paths))

    def amount(self, path: str) -> Column:
        """Return a ``numbers`` field as a monetary amount, or null if it is not a valid amount."""
        return payload.as_amount(self._member(path))

    def look_up(self, path: str) -> Column:
        """Return any field as a VARIANT. This re-parses the source, so use it only in rare branches."""
        return _get_nested_field(
            F.from_json(self.source, _build_struct_schema({path: "variant"})), path
        )

    def _member(self, path: str) -> Column:
        return F.col(f"{self.name}.{path}")

    def _is_string(self, path: str) -> Column:
        return payload.is_string(self.look_up(path))

    def _unless_empty(self, path: str) -> Column:
        text = self._member(path)
        text_if_quoted = F.when(self._is_string(path), text)
        return F.when(text.isin(_EMPTY_UNLESS_QUOTED), text_if_quoted).when(
            text != "", text
        )


@cached_expression
def _parse_with_fallback(wanted: JsonObject) -> Column:
    """Try a fast strict parse, which handles nearly all objects, then fall back to a slower exact one."""
    strict_result = payload.parse_strict(wanted.source, wanted.schema)
    fast_result = bind(
        strict_result, lambda parsed: F.when(~_is_inexact(wanted, parsed), parsed)
    )
    variant_schema = replace(
        wanted, texts=(), numbers=(*wanted.texts, *wanted.numbers)
    ).schema

    def parse_exact(text: Column) -> Column:
        results = F.array(F.from_json(text, wanted.schema)), F.array(
            payload.parse_value(text).try_cast(variant_schema)
        )
        return F.zip_with(
            *results,
            lambda parsed, variants: _merge_parsed_fields(wanted, parsed, variants),
        )[0]

    return F.coalesce(
        fast_result, bind(shielded(wanted.source, exact_numbers=True), parse_exact)
    )


def _is_inexact(wanted: JsonObject, parsed: Column) -> Column:
    """Check whether a number was parsed as a double or a text field may contain escaped emoji."""
    checks = [F.lit(False)]
    if wanted.numbers:
        checks += [
            F.exists(
                _get_nested_fields(parsed, wanted.numbers),
                lambda value: F.schema_of_variant(value) == "DOUBLE",
            )
        ]
    if wanted.texts:
        checks += [
            F.exists(
                _get_nested_fields(parsed, wanted.texts),
                lambda text: text.contains(r"\uD"),
            )
        ]
    return null_as_false(reduce(or_, checks))


def _merge_parsed_fields(
    wanted: JsonObject, parsed: Column, variants: Column
) -> Column:
    """Merge the permissive and VARIANT parse results for an object preprocessed by ``shielded``.

    A nested object or array that doesn't match the schema is null, even if an earlier duplicate key matched.
    """

    def restore_text(draft: Column, value: Column) -> Column:
        is_string = payload.is_string(value) | is_chunked_string(draft)
        return F.when(is_string, restore_string(draft)).otherwise(finish_draft(draft))

    def restore_number(value: Column) -> Column:
        text = payload.as_text(value)
        literal = F.when(
            text.startswith(NUMBER_TAG), F.substr(text, F.lit(len(NUMBER_TAG) + 1))
        )
        return F.coalesce(to_decimal(literal, "decimal(38,19)").cast("variant"), value)

    def build_struct(restored: Column, schema: StructType, prefix: str = "") -> Column:
        def build_field(path: str, dtype: DataType) -> Column:
            for name, paths in (("texts", wanted.texts), ("numbers", wanted.numbers)):
                if path in paths:
                    return restored[name][paths.index(path)]
            nested = (
                build_struct(restored, dtype, f"{path}.")
                if isinstance(dtype, StructType)
                else _get_nested_field(parsed, path)
            )
            return F.when(_get_nested_field(variants, path).isNotNull(), nested)

        return F.struct(
            *(
                build_field(prefix + field.name, field.dataType).alias(field.name)
                for field in schema
            )
        )

    restored_cols = []
    if wanted.texts:
        drafts = _get_nested_fields(parsed, wanted.texts)
        text_variants = _get_nested_fields(variants, wanted.texts)
        restored_cols += [
            F.zip_with(drafts, text_variants, restore_text).alias("texts")
        ]
    if wanted.numbers:
        restored_cols += [
            F.transform(
                _get_nested_fields(variants, wanted.numbers), restore_number
            ).alias("numbers")
        ]
    schema = StructType.fromDDL(wanted.schema)
    return F.when(
        variants.isNotNull(),
        bind(F.struct(*restored_cols), lambda restored: build_struct(restored, schema)),
    )


def _is_compact_date(text: Column) -> Column:
    """Check for a date like ``20251201``, the only date format that is also a valid JSON number."""
    return (F.octet_length(text) == 8) & text.rlike(r"\A\d+\z")


def _get_nested_field(struct: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), struct)


def _get_nested_fields(struct: Column, paths: tuple[str, ...]) -> Column:
    return F.array(*(_get_nested_field(struct, path) for path in paths))


def _build_struct_schema(types_by_path: Mapping[str, str]) -> str:
    """Build a DDL struct schema from a mapping of dotted paths to types."""
    fields, nested = {}, defaultdict(dict)
    for path, dtype in types_by_path.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested[name][subpath] = dtype
        else:
            fields[name] = dtype
    fields |= {
        name: _build_struct_schema(child_types) for name, child_types in nested.items()
    }
    return (
        "struct<"
        + ", ".join(f"{quoted(name)}: {dtype}" for name, dtype in fields.items())
        + ">"
    )
