"""List catalog objects and check that the required schemas are visible to the session."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import to_utc_ntz
from salesflow.operators.groups import union_all
from salesflow.plans.sales.basics import IS_SALE
from salesflow.sources import catalog

logger = logging.getLogger(__name__)


def describe_schema(spark: SparkSession, schema: str) -> DataFrame:
    """List an allowed schema's tables, then its views, in name order with row counts and ``columns``."""

    def describe_table(
        df: DataFrame, sort_no: int, table_type: str, name: str
    ) -> DataFrame:
        column_names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
        return df.select(
            F.lit(name).alias("table_name"),
            F.lit(table_type).alias("table_type"),
            F.lit(sort_no).alias("sort_no"),
            F.count("*").alias("row_count"),
            F.arrays_zip(
                column_names.alias("column_name"), data_types.alias("data_type")
            ).alias("columns"),
        )

    descriptions = [
        describe_table(
            catalog.read_catalog_table(spark, schema, name), sort_no, table_type, name
        )
        for sort_no, (table_type, name) in enumerate(
            catalog.list_objects(spark, schema), start=1
        )
    ]
    return (
        union_all(*descriptions)
        if descriptions
        else describe_table(spark.range(0), 0, "", "").where("false")
    )


def list_schema(spark: SparkSession, schema: str) -> DataFrame:
    """List the columns of all tables and views in an allowed schema. This is read-only."""
    columns = describe_schema(spark, schema).select("*", F.posexplode("columns"))
    column_no = (F.col("pos") + 1).alias("column_no")
    return columns.select(
        "table_name", "table_type", "sort_no", column_no, "col.*", "row_count"
    )


def schema_visibility(spark: SparkSession) -> DataFrame:
    """Report whether each allowed schema is visible and whether it is required, with session metadata."""
    schema_names = F.explode(F.lit(list(catalog.ALLOWED_SCHEMAS))).alias("schema_name")
    visible_schemas = catalog.list_visible_schemas(spark).withColumn(
        "seen", F.lit(True)
    )
    is_required = F.col("schema_name").isin(*catalog.REQUIRED_SCHEMAS)
    return (
        spark.range(1)
        .select(schema_names)
        .join(visible_schemas, "schema_name", "left")
        .select(
            "schema_name",
            F.isnotnull("seen").alias("visible"),
            is_required.alias("required"),
            (is_required & F.isnull("seen")).alias("missing"),
            F.version().alias("engine_version"),
            to_utc_ntz(F.current_timestamp()).alias("checked_at"),
            F.current_user().alias("user_name"),
        )
    )


def catalog_objects(
    spark: SparkSession, data_dir: str, schema: str = "core"
) -> DataFrame:
    """Register orders, items, sellers and a view of paid orders in a schema, then list its objects."""
    for table in ("stored_orders", "stored_items", "stored_sellers"):
        catalog.register_external_table(spark, data_dir, schema, table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {catalog.validate_and_quote_table(schema, 'paid_orders')} AS "
        f"SELECT * FROM {catalog.validate_and_quote_table(schema, 'stored_orders')} WHERE {IS_SALE}"
    )
    return describe_schema(spark, schema).drop("columns")


def catalog_schema_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the order ingestion logs and a view of failed pages in staging, then run ``list_schema``."""
    for table in ("sync_runs", "order_pages", "order_details"):
        catalog.register_external_table(spark, data_dir, "staging", table)
    spark.sql(
        "CREATE OR REPLACE VIEW staging.failed_pages AS SELECT page_id, run_id, http_status "
        "FROM staging.order_pages WHERE http_status IS DISTINCT FROM 200"
    )
    return list_schema(spark, "staging")


def catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the schemas this library populates and report which expected schemas are not visible.

    Each registered table is read through the catalog, so an unreadable table fails the health check.
    """
    for schema, table in (("marketplace", "stored_orders"), ("staging", "order_pages")):
        catalog.register_external_table(spark, data_dir, schema, table)
        row_count = catalog.read_catalog_table(spark, schema, table).count()
        logger.info("%s.%s is readable and has %d rows", schema, table, row_count)
    for schema in ("core", "wordpress"):
        catalog.ensure_schema(spark, schema)
    return schema_visibility(spark)
