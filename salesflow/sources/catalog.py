"""Spark catalog access. Schemas are allowlisted and identifiers are validated before use in SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow.functions.columns import quoted
from salesflow.schemas import SCHEMAS
from salesflow.session import get_shared_folder
from salesflow.sources.folders import Folder
from salesflow.sources.store import COMMITS_DIR, Store
from salesflow.sources.tables import find_loaded_table, table_path

# The schemas that may be browsed, and the subset that must be visible in a healthy installation.
ALLOWED_SCHEMAS = ("staging", "core", "wordpress", "active_campaign", "marketplace")
REQUIRED_SCHEMAS = ("wordpress", "active_campaign")

# Holds a loaded table's path, hex-encoded because Spark redacts values containing words such as "url".
_STORE_PROPERTY = "salesflow.folder"


def validate_and_quote_schema(schema: str) -> str:
    """Check the schema against the allowlist and return its quoted name."""
    if schema not in ALLOWED_SCHEMAS:
        raise ValueError(
            f"schema {schema!r} is not one of {', '.join(ALLOWED_SCHEMAS)}"
        )
    return f"`{schema}`"


def validate_and_quote_table(schema: str, table: str) -> str:
    """Validate the schema and the table or view name, and return the quoted, qualified name."""
    if not re.fullmatch("[A-Za-z0-9_]+", table):
        raise ValueError(
            f"table name {table!r} may only have ASCII letters, digits and _"
        )
    return f"{validate_and_quote_schema(schema)}.`{table}`"


def read_catalog_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Read a table or view. Views from ``register_store_view`` are read via their store to skip stale files."""
    qualified_name = validate_and_quote_table(schema, table)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
    if _STORE_PROPERTY in properties:
        root, _, table = (
            bytes.fromhex(properties[_STORE_PROPERTY]).decode().rpartition("/")
        )
        return Store(spark, root).read(table)
    return spark.table(qualified_name)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create an allowed schema in the shared folder if it doesn't exist."""
    quoted_schema = validate_and_quote_schema(schema)
    location = (
        Folder(spark, get_shared_folder(spark)) / f"schemas/{schema}"
    ).absolute()
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted_schema} LOCATION {_string_literal(location)}"
    )


def register_external_table(
    spark: SparkSession, data_dir: str, schema: str, table: str
) -> None:
    """Register an input table in the catalog under the same name, without copying its data.

    Replaces any existing registration. Managed tables are never modified.
    """
    if loaded_table := find_loaded_table(spark, data_dir, table):
        register_store_view(Store(spark, data_dir), loaded_table, schema, table)
        return
    qualified_name = _drop_existing_registration(spark, schema, table)
    location = Folder(spark, table_path(data_dir, table)).absolute()
    spark.catalog.createTable(
        qualified_name, location, "parquet", StructType.fromDDL(SCHEMAS[table])
    )


def register_store_view(store: Store, table: str, schema: str, view_name: str) -> None:
    """Register a store table as a view that resolves the latest commit at query time."""
    root = store.root.absolute()
    properties = f"'{_STORE_PROPERTY}' = '{f'{root}/{table}'.encode().hex()}'"
    parts_expr = (
        f"variant_get(state, '$.tables.{table}.parts', 'array<struct<path: string>>')"
    )
    store.spark.sql(f"""
        CREATE VIEW {_drop_existing_registration(store.spark, schema, view_name)} TBLPROPERTIES ({properties}) AS
        WITH newest AS (
            SELECT parse_json(max_by(value, _metadata.file_name)) AS state
            FROM text.{quoted(f"{root}/{COMMITS_DIR}/*.json")}
        ), parts AS (
            SELECT substring_index(part.path, '/', -1) AS name FROM newest LATERAL VIEW explode({parts_expr}) AS part
        )
        SELECT {", ".join(map(quoted, store.read(table).columns))} FROM parquet.{quoted(f"{root}/{table}/*")}
        WHERE _metadata.file_name IN (TABLE parts) OR split_part(_metadata.file_path, '/', -2) IN (TABLE parts)
        """)


def _drop_existing_registration(spark: SparkSession, schema: str, table: str) -> str:
    """Drop any external table or store view with this name and return the quoted, qualified name."""
    qualified_name = validate_and_quote_table(schema, table)
    ensure_schema(spark, schema)
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {qualified_name}")
        elif _STORE_PROPERTY in dict(
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ):
            spark.sql(f"DROP VIEW {qualified_name}")
        else:
            raise ValueError(f"{qualified_name} exists and is not an external table")
    return qualified_name


def list_objects(spark: SparkSession, schema: str) -> list[tuple[str, str]]:
    """Return sorted ``(type, name)`` pairs for the permanent tables and views in a schema."""
    quoted_schema = validate_and_quote_schema(schema)
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {quoted_schema}").collect()
        if row.namespace
    }
    return sorted(
        ("VIEW" if row.tableName in views else "BASE TABLE", row.tableName)
        for row in spark.sql(f"SHOW TABLES IN {quoted_schema}").collect()
        if not row.isTemporary
    )


def list_visible_schemas(spark: SparkSession) -> DataFrame:
    """Return the ``schema_name`` of every schema visible to the session."""
    return spark.sql("SHOW SCHEMAS").toDF("schema_name")


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
