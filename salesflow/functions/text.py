"""Lenient string parsing and cleaning. These functions do not raise on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column, null_as_false
from salesflow.schemas import MONEY

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Matches zero with an exponent, or a number so small that rescaling it would take minutes.
_ZERO_OR_UNDERFLOW = r"\A *+[+-]?(?:[0.]++[eE]|[0-9.]++[eE]-0*+[0-9]{4}).*"
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty."""
    return null_as_false(F.octet_length(text) > 0)


def or_default(text: ColumnOrName, default: str) -> Column:
    """Replace a null or empty string with the default."""
    return F.when(is_non_empty(text), as_column(text)).otherwise(default)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    trim_pattern = rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z"
    return F.regexp_replace(text, trim_pattern, "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or whitespace-only."""
    return F.coalesce(text, F.lit("")).rlike(rf"\A{_WHITE_SPACE}*+\z")


def first_not_blank(
    *texts: ColumnOrName, default: str | None = None, required: str | None = None
) -> Column:
    """Return the first non-blank string, stripped, or the default if all are blank.

    With no default, fall back to null, or raise an error naming ``required`` if it is set.
    """
    stripped = [F.nullif(strip(text), F.lit("")) for text in texts]
    if default is None and required:
        return F.coalesce(
            *stripped,
            F.raise_error(f"{required} is blank everywhere and has no default"),
        )
    return F.coalesce(*stripped, F.lit(default))


def normalize_setting(text: ColumnOrName, default: str) -> Column:
    """Strip and uppercase a setting. The default applies only to null or empty input."""
    return F.upper(strip(or_default(text, default)))


def to_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as BIGINT; return null if invalid."""
    return F.regexp_extract(text, _INTEGER, 0).try_cast("bigint")


def to_decimal(text: ColumnOrName, decimal_type: str = MONEY) -> Column:
    """Parse a numeric string as a decimal, rounding half away from zero; return null if invalid."""
    number = F.regexp_extract(text, _NUMBER, 0)
    return F.regexp_replace(number, _ZERO_OR_UNDERFLOW, "0").try_cast(decimal_type)


def to_whole_number(text: ColumnOrName, default: int = 0) -> Column:
    """Parse a numeric string as BIGINT, truncating toward zero; return the default if the cast fails."""
    return F.coalesce(
        to_decimal(text, "decimal(38,19)").try_cast("bigint"), F.lit(default)
    )


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def parse_seller_number(text: ColumnOrName) -> Column:
    """Parse the digits of a formatted ID such as ``ID-3000.074`` as a positive integer; otherwise null."""
    return F.nullifzero(extract_digits(text).try_cast("bigint"))


def prefix(text: ColumnOrName, length: int) -> Column:
    """Truncate a string to ``length`` code points, for length-limited columns and masked values."""
    return F.substring(text, 1, length)


def sanitize_file_name(text: ColumnOrName) -> Column:
    """Replace every character except Unicode letters, numbers and ``- _ . @`` with ``_``."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}\-_.@]", "_")


def is_http_url(text: ColumnOrName) -> Column:
    """Check whether the string starts with ``http://`` or ``https://``."""
    return as_column(text).rlike(r"\Ahttps?://")


def format_url_path(template: str, *parts: ColumnOrName) -> Column:
    """Fill each ``%s`` in the template with a part, percent-encoded so it cannot alter the URL structure."""
    texts = (as_column(part).cast("string") for part in parts)
    encoded_parts = (
        F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")) for text in texts
    )
    return F.format_string(template, *encoded_parts)
