"""Classify logged HTTP responses. A null status means no response was received."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName, as_column, null_as_false
from salesflow.functions.payload import get_member, parse_value

# Markers that distinguish a marketplace policy rejection from an invalid-token error.
POLICY_BLOCKER = "PolicyAgent"
POLICY_CODE_PREFIX = "PA_"


def fails(status: ColumnOrName) -> Column:
    """Check whether the request got no response or an error status (400 or above)."""
    return ~null_as_false(as_column(status) < 400)


def is_success_status(status: ColumnOrName) -> Column:
    """Check whether the status is 2xx."""
    return null_as_false(as_column(status).between(200, 299))


def is_blocked(status: ColumnOrName, body: ColumnOrName) -> Column:
    """Check whether marketplace policy blocked the request. Only 403 response bodies are parsed."""
    error_body = parse_value(F.when(as_column(status) == 403, as_column(body)))
    blocked_by, code = (
        get_member(error_body, name, "string") for name in ("blocked_by", "code")
    )
    return null_as_false(
        (blocked_by == POLICY_BLOCKER) & code.startswith(POLICY_CODE_PREFIX)
    )
