"""Explode arrays inside JSON strings into rows. An invalid element never affects the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import payload
from salesflow.functions.columns import bind, cached_expression, null_as_false
from salesflow.functions.compact import LONG_NUMBER_TAIL, finish_draft, protect_numbers
from salesflow.functions.oversized import shielded
from salesflow.operators.json_text import JsonObject
from salesflow.operators.nested import explode_list, with_computed_once

# Values that from_json may misrepresent when read as strings: strings starting with "{" and long numbers.
_SLOW_PATH_PATTERN = r'[.eE{\\](?:(?<="\{)|u007[bB]|' + LONG_NUMBER_TAIL + ")"


def explode_json_list(
    df: DataFrame,
    source: str,
    member: str,
    pos_col: str,
    keep_empty: bool = False,
    drafts: str | None = None,
) -> DataFrame:
    """Explode the array field ``member`` of the JSON object in column ``source``, dropping ``source``.

    ``pos_col`` holds the element's zero-based position and ``raw_json`` its compact JSON. With
    ``keep_empty``, a row with no elements is kept, with a null position and the field's own value
    as ``raw_json``. ``is_unparsable`` flags a source that is not valid JSON.

    Drafts are array elements read as strings by ``from_json``. ``is_plain`` indicates that they are
    lossless for arrays nested in the element. If a ``drafts`` column is given, rows where it is not
    null skip re-parsing the source.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name not in (source, drafts, "is_plain", "is_unparsable")
    ]
    for columns in _splitting_steps(source, member, keep_empty, drafts):
        df = df.withColumns(columns)
    raw_json = _element_json("_entry", "_instead")
    exploded = explode_list(
        df, F.arrays_zip("_drafts", "_others"), pos_col, "_entry", keep_empty
    )
    return exploded.select(
        *passthrough_cols,
        pos_col,
        raw_json.alias("raw_json"),
        "is_plain",
        "is_unparsable",
    )


def explode_json_objects(
    df: DataFrame,
    source: str,
    member: str,
    pos_col: str,
    element: JsonObject,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode like ``explode_json_list``, but return each ``element`` parsed instead of as raw JSON.

    Most arrays fully match the element schema and are parsed in one pass, at a third of the cost.
    Only the rest are split into JSON strings, so ``element.source`` is populated only for their rows.
    """
    passthrough_cols = [name for name in df.columns if name != source]
    df = df.withColumn("_objects", _parse_list_fast(source, member, element))
    df = df.withColumn(source, F.when(F.isnull("_objects"), F.col(source)))
    for columns in _splitting_steps(source, member, False, None):
        df = df.withColumns(columns)
    parsed_or_split = F.arrays_zip(
        F.coalesce("_objects", F.array()).alias("parsed"),
        F.coalesce(F.arrays_zip("_drafts", "_others"), F.array()).alias("split"),
    )
    exploded = explode_list(df, parsed_or_split, pos_col, "_entry", keep_empty).select(
        *passthrough_cols,
        pos_col,
        "_entry.parsed",
        _element_json("_entry.split").alias(element.source),
    )
    parsed = F.coalesce("parsed", element.members())
    return with_computed_once(exploded, **{element.name: parsed}).drop("parsed")


@cached_expression
def _parse_list_fast(source: str, member: str, element: JsonObject) -> Column:
    """Parse the array in one pass. Return null if any element violates the schema or needs its raw JSON."""

    def null_if_needs_source(objects: Column) -> Column:
        return F.when(~F.exists(objects, element.needs_source), objects)

    parsed = payload.parse_strict(source, f"struct<{member}: array<{element.schema}>>")[
        member
    ]
    return F.get(F.transform(F.array(parsed), null_if_needs_source), 0)


@cached_expression
def _splitting_steps(
    source: str, member: str, keep_empty: bool, drafts: str | None
) -> list[dict[str, Column]]:
    """Build the ``withColumns`` steps that split the array. Each step depends on the previous ones."""
    is_plain = F.col("is_plain")
    existing_drafts = F.col(drafts) if drafts else F.lit(None)
    schema = f"struct<{member}: array<string>>"

    def protect_if_needed(text: Column) -> Column:
        return F.when(is_plain, text).otherwise(protect_numbers(text))

    # Drafts lose the quotes around strings, so arrays with non-object elements are also parsed as VARIANT.
    # So is JSON that failed the strict parse because of an oversized value or an earlier duplicate key.
    has_objects_only = is_plain & F.forall(
        "_first_try", lambda draft: null_as_false(draft.startswith("{"))
    )
    member_variant = payload.get_member("_value", member)
    variants = member_variant.try_cast("array<variant>")
    parsable_json = protect_if_needed(F.coalesce("_shielded", "_unsure"))
    fallback_drafts = F.when(F.isnotnull(variants), F.from_json(parsable_json, schema))[
        member
    ]
    non_object_json = F.transform(
        variants, lambda value: F.when(~payload.is_object(value), F.to_json(value))
    )
    keep_empty_row = F.lit(keep_empty) & ~null_as_false(F.array_size("_drafts") > 0)
    return [
        {
            "is_plain": F.isnotnull(existing_drafts)
            | ~F.col(source).rlike(_SLOW_PATH_PATTERN)
        },
        {
            "_first_try": F.coalesce(
                existing_drafts,
                payload.parse_strict(protect_if_needed(F.col(source)), schema)[member],
            )
        },
        {"_unsure": F.when(~null_as_false(has_objects_only), F.col(source))},
        {"_as_it_is": payload.parse_value("_unsure")},
        {
            "_shielded": F.when(
                F.isnotnull("_unsure") & F.isnull("_as_it_is"), shielded("_unsure")
            )
        },
        {"_value": F.coalesce("_as_it_is", payload.parse_value("_shielded"))},
        {"_drafts": F.coalesce("_first_try", fallback_drafts)},
        {
            "_others": F.when(F.isnull("_unsure"), F.array()).otherwise(
                non_object_json
            ),
            "_instead": F.when(
                keep_empty_row,
                F.coalesce(F.to_json(member_variant), F.to_json("_first_try")),
            ),
            "is_unparsable": F.isnotnull("_unsure") & F.isnull("_value"),
        },
    ]


@cached_expression
def _element_json(entry: str, *overrides: str) -> Column:
    return bind(
        F.coalesce(*overrides, f"{entry}._others", f"{entry}._drafts"), finish_draft
    )
