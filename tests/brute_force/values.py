"""JSON parsing and type coercion helpers for the reference implementations."""

import hashlib
import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

INVALID = object()
EPOCH = datetime(1970, 1, 1)
SECOND = timedelta(seconds=1)


def load(raw_json):
    try:
        return json.loads(raw_json, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return None


def dump(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(name)}:{dump(member)}" for name, member in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def get(value, *paths):
    """Return the first truthy value at the given dotted paths, falling back to the value at the last path."""
    for path in paths:
        node = value
        for key in path.split("."):
            node = node.get(key) if isinstance(node, dict) else None
        if node:
            break
    return node


def text(value):
    return value if value is None or isinstance(value, str) else dump(value)


def integer(value, bad=None):
    if value is None:
        return None
    if isinstance(value, (int, Decimal)) or re.fullmatch(
        r" *[+-]?[0-9]+ *", text(value)
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else bad
    return bad


def number(value):
    is_numeric = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text(value) or "", re.A
    )
    return Decimal(value) if is_numeric else None


def amount(value):
    parsed = number(value)
    if parsed is None or parsed.copy_abs() >= Decimal("9999999999999999.99995"):
        return None
    return parsed.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def time(value):
    iso_pattern = r"\d{4}-?\d\d-?\d\d([T ]\d\d(:?\d\d(:?\d\d([.,]\d+)?)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?"
    if not isinstance(value, str) or not re.fullmatch(iso_pattern, value, re.A):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    if parsed.tzinfo is None:
        return parsed
    if abs(parsed.utcoffset()) > timedelta(hours=18):
        return None
    return parsed.astimezone(timezone.utc).replace(tzinfo=None)


def seconds(timestamp):
    return (timestamp - EPOCH) // SECOND


def parse_seller_id(value):
    return integer(re.sub("[^0-9]", "", text(value) or "")) or None


def digest(value):
    if value is None:
        return None
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def is_blocked(response):
    body = load(response["body"])
    error_signature = (
        response["http_status"],
        get(body, "blocked_by"),
        (text(get(body, "code")) or "")[:3],
    )
    return error_signature == (403, "PolicyAgent", "PA_")
