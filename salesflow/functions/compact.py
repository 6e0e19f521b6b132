"""Minify JSON for archiving, preserving key order, unescaped Unicode and numeric precision.

VARIANT sorts object keys, so this module uses ``from_json``, which serializes nested values compactly
and in order. That intermediate *draft* has two problems: decimals are converted to doubles, and emoji
are escaped. Each is fixed in a separate branch that runs only for affected payloads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column, bind
from salesflow.functions.oversized import NUMBER_TAG, TAG, restore_oversized_values

# Matches after the decimal point or "e" of a number that has an exponent or exceeds double precision.
LONG_NUMBER_TAIL = (
    r"(?=[\d+-])(?<=\d[.eE])(?:(?<!\.)|(?<=\d{8}.)|\d{8})[\d.eE+-]*+[\s,\]}]"
)

_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."


def compact(text: ColumnOrName) -> Column:
    """Minify a JSON object or array."""
    return compact_member(F.concat(F.lit('{"v":'), text, F.lit("}")), "v")


def compact_member(text: ColumnOrName, field_name: str) -> Column:
    """Extract an object or array field from a JSON object as minified JSON."""
    text = as_column(text)
    has_long_number = text.rlike(f"[.eE]{LONG_NUMBER_TAIL}")
    protected_json = F.when(has_long_number, protect_numbers(text)).otherwise(text)
    draft = F.from_json(protected_json, f"{field_name} STRING")[field_name]
    return bind(draft, finish_draft)


def protect_numbers(text: ColumnOrName) -> Column:
    """Wrap JSON numbers in tagged strings so ``from_json`` preserves them exactly."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{NUMBER_TAG}$2"')


def finish_draft(draft: Column) -> Column:
    """Decode escaped surrogate pairs, and restore tagged numbers and other encoded values."""

    def decode_token(token: Column) -> Column:
        character = F.decode(
            F.unhex(F.replace(token, F.lit(r"\u"), F.lit(""))), "UTF-16BE"
        )
        return F.when(token.startswith(r"\uD"), character).otherwise(token)

    tokens = F.regexp_extract_all(draft, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]++"), 0)
    decoded = F.concat_ws("", F.transform(tokens, decode_token))
    return F.when(
        draft.contains(r"\uD") | draft.contains(TAG), restore_oversized_values(decoded)
    ).otherwise(draft)
