"""Parse grants (token endpoint responses) and upsert them into the tokens table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.secrets import digest
from salesflow.functions.times import add_seconds
from salesflow.operators.json_text import JsonObject
from salesflow.operators.upsert import STAMP_COLUMNS, with_version_stamps, upsert
from salesflow.sources.ledger import TOKENS

DEFAULT_LIFETIME_SECONDS = 3600
TOKEN_FIELDS = ("access_token", "refresh_token", "token_type", "scope")
# Returned in the token endpoint's error or message field when reauthentication is required.
INVALID_GRANT_ERROR = "invalid_grant"


def token_columns(grant: JsonObject) -> dict[str, Column]:
    """Extract ``TOKEN_FIELDS`` from a parsed grant or bundle. Empty tokens become null."""
    return {
        "access_token": grant.filled("access_token"),
        "refresh_token": grant.filled("refresh_token"),
        "token_type": grant.text("token_type"),
        "scope": grant.text("scope"),
    }


def with_grant(rows: DataFrame, body: str, granted_at: str) -> DataFrame:
    """Replace the JSON ``body`` column with its token columns, ``expires_at`` and ``is_spent``."""
    grant = JsonObject(
        body, "granted", (*TOKEN_FIELDS, "error", "message"), ("expires_in",)
    )
    expires_in = grant.integer("expires_in")
    lifetime = F.when(expires_in > 0, expires_in).otherwise(DEFAULT_LIFETIME_SECONDS)
    is_invalid_grant = F.lit(INVALID_GRANT_ERROR).isin(
        grant.text("error"), grant.text("message")
    )
    return (
        grant.parse(rows)
        .withColumns(
            {**token_columns(grant), "lifetime": lifetime, "is_spent": is_invalid_grant}
        )
        .withColumn("expires_at", add_seconds(granted_at, "lifetime"))
        .drop(body, grant.name, "lifetime")
    )


def build_token_versions(
    grants: DataFrame, time_column: str, serial_column: str
) -> DataFrame:
    """Convert grants to token change records, versioned by the time and serial columns."""
    return with_version_stamps(grants, time_column, serial_column).select(
        "seller_id",
        *TOKEN_FIELDS,
        "expires_at",
        F.col(time_column).alias("last_refresh_at"),
        *STAMP_COLUMNS,
    )


def upsert_tokens(tokens: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert each seller's latest grant, preserving ``obtained_at`` from the first connection."""
    changes = versions.withColumn("obtained_at", F.col("last_refresh_at"))
    return upsert(tokens, changes, TOKENS.key, TOKENS.insert_only)


def mask_tokens(tokens: DataFrame) -> DataFrame:
    """Replace access and refresh tokens with digests so the table is safe to display."""
    column_mapping = {
        "access_token": "access_digest",
        "refresh_token": "refresh_digest",
    }
    return tokens.withColumns(
        {name: digest(name) for name in column_mapping}
    ).withColumnsRenamed(column_mapping)
