"""Lossless encoding of JSON values that exceed Spark's parser limits.

The parsers reject an entire document that has a 20-million-character string, a 50,000-character key,
a 1,000-digit number or 1,000 nesting levels. ``shielded`` encodes only those values as tagged strings
of bounded length, and ``restore_oversized_values`` decodes any fragment of the document after parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import bind, cached_expression, indices_where

TAG = "~6f1c0b52e9d84a37"
NUMBER_TAG, _DEEP_TAG = f"{TAG}#", f"{TAG}^"
# Long strings are encoded as arrays of chunks; long keys are split across multiple fields.
_OPEN = f'["{TAG}<'
_JOINT = f'{TAG}","'
_CLOSE = f'{TAG}>"]'
_NAME_JOINT = f'{TAG}":null,"'

_MAX_DEPTH = 200
_MAX_NAME = 40_000
_MAX_STRING = 10_000_000
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
# Numbers left unencoded: either all that the parsers accept, or only those they parse without loss.
_SHORT_NUMBER = r"[\d-][\d.eE+-]{0,500}+(?![\d.eE+-])"
_EXACT_NUMBER = r"-?(?:[\d.]{1,30}+(?![\d.eE])|0(?:\.0{1,30}+)?[eE][+-]?\d{1,9}+)"
_STRING_CHUNK = r"(?:\\u[dD][89abAB]..\\u....|\\u....|\\.|[^\\]){1,10000}+"


@cached_expression
def shielded(source: str, exact_numbers: bool = False) -> Column:
    """Encode a JSON column to fit the parser limits. ``exact_numbers`` also prevents conversion to double."""
    safe_number = _EXACT_NUMBER if exact_numbers else _SHORT_NUMBER
    next_number = rf'\G((?:{_STRING}|[^"\d-]++|{safe_number})*+)({_NUMBER})'
    tagged = F.regexp_replace(source, next_number, f'$1"{NUMBER_TAG}$2"')
    return bind(bind(tagged, _encode_deep_values), _chunk_long_strings)


def restore_oversized_values(compact_json: Column) -> Column:
    """Restore the original values in compact JSON extracted from ``shielded`` output."""
    for marker, original in (
        (_JOINT, ""),
        (_NAME_JOINT, ""),
        (_OPEN, '"'),
        (_CLOSE, '"'),
    ):
        compact_json = F.replace(compact_json, F.lit(marker), F.lit(original))
    untagged = F.regexp_replace(compact_json, f'"{NUMBER_TAG}([^"]*+)"', "$1")
    delimited = F.regexp_replace(
        untagged, rf'"\Q{_DEEP_TAG}\E([^"]*+)"', f"{TAG}$1{TAG}"
    )
    decoded = F.transform(
        F.split(delimited, TAG),
        lambda part, index: F.when(index % 2 == 0, part).otherwise(
            F.unhex(part).cast("string")
        ),
    )
    return F.concat_ws("", decoded)


def is_chunked_string(field: Column) -> Column:
    """Check whether a field of ``shielded`` output, read as a string, is an array of string chunks."""
    return field.startswith(_OPEN)


def restore_string(field: Column) -> Column:
    """Restore the original string or number text from a field of ``shielded`` output read as a string."""
    joined = F.concat_ws("", F.from_json(field, "array<string>"))
    tag_pattern = rf"\A(?:{TAG}[<#])+|{TAG}(?:>\z)?"
    return F.regexp_replace(
        F.when(is_chunked_string(field), joined).otherwise(field), tag_pattern, ""
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _encode_deep_values(text: Column) -> Column:
    open_bracket_count = F.octet_length(text) - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    tokens = _extract_matches(
        text, rf'[\[\]{{}}]|(?:{_STRING}|[^"\[\]{{}}]++)++|(?s:".*)'
    )
    return F.when(
        open_bracket_count > _MAX_DEPTH, bind(tokens, _flatten_deep_tokens)
    ).otherwise(text)


def _chunk_long_strings(text: Column) -> Column:
    tokens = _extract_matches(text, rf'{_STRING}(?:\s*+:)?|[^"]++|(?s:".*)')
    return F.when(
        F.octet_length(text) > _MAX_NAME,
        F.concat_ws("", F.transform(tokens, _chunk_string_token)),
    ).otherwise(text)


def _flatten_deep_tokens(tokens: Column) -> Column:
    """Concatenate bracket and content tokens, encoding values nested beyond ``_MAX_DEPTH`` as hex strings."""

    def find_depth_crossings(
        brackets: Column, symbols: list[str], balance: int
    ) -> Column:
        # If the n-th opening (or closing) bracket is the k-th overall, its type outnumbers the other by 2n - k.
        matches = indices_where(brackets, lambda index: tokens[index].isin(symbols))
        return F.transform(
            F.filter(matches, lambda k, n: 2 * n - k + 1 == balance),
            lambda k: brackets[k],
        )

    def find_segment_bounds(brackets: Column) -> Column:
        starts = find_depth_crossings(brackets, ["[", "{"], _MAX_DEPTH + 1)
        ends = F.transform(
            find_depth_crossings(brackets, ["]", "}"], -_MAX_DEPTH),
            lambda index: index + 1,
        )
        return F.sort_array(F.concat(F.array(F.lit(0)), starts, ends))

    def encode_segment(bounds: Column, start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(bounds, index + 1), F.size(tokens))
        text = F.concat_ws("", F.slice(tokens, start + 1, end - start))
        minified = F.regexp_replace(text, rf"({_STRING})|\s++", "$1")
        return F.when(index % 2 == 0, text).otherwise(
            F.concat(F.lit(f'"{_DEEP_TAG}'), F.hex(minified), F.lit('"'))
        )

    def concat_segments(bounds: Column) -> Column:
        return F.concat_ws(
            "",
            F.transform(
                bounds, lambda start, index: encode_segment(bounds, start, index)
            ),
        )

    return bind(
        bind(
            indices_where(tokens, lambda token: token.isin(*"[]{}")),
            find_segment_bounds,
        ),
        concat_segments,
    )


def _chunk_string_token(token: Column) -> Column:
    chunks = _extract_matches(
        F.regexp_extract(token, r'(?s)\A"(.*)"\s*+:?\z', 1), _STRING_CHUNK
    )
    is_string = token.rlike(rf"\A{_STRING}")
    size = F.octet_length(token)
    return (
        F.when((size <= _MAX_NAME) | ~is_string, token)
        .when(
            token.endswith(":"),
            F.concat(F.lit('"'), F.concat_ws(_NAME_JOINT, chunks), F.lit('":')),
        )
        .when(size <= _MAX_STRING, token)
        .otherwise(F.concat(F.lit(_OPEN), F.concat_ws(_JOINT, chunks), F.lit(_CLOSE)))
    )
