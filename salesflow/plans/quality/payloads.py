"""Profile incoming payloads and audit the results of lenient type conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.times import truncate_to_day
from salesflow.operators.json_profile import profile_json
from salesflow.operators.json_text import JsonObject
from salesflow.plans.orders.lines import (
    LINE,
    LINE_POSITION_COLUMNS,
    PRICE_FIELDS,
    explode_lines,
)
from salesflow.plans.orders.records import (
    AMOUNT_FIELDS,
    ID_MEMBERS,
    ORDER,
    STATE_COLUMNS,
    TIME_FIELDS,
    explode_records,
    read_records,
    valid,
    with_order_fields,
)
from salesflow.sources.tables import read_deduplicated_log, read_table

CAST_OUTCOMES = ("missing", "converted", "failed")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types in raw orders to detect schema drift."""
    records = explode_records(read_deduplicated_log(spark, data_dir, "order_pages"))
    return profile_json(records, "raw_json", "fetched_at")


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, successful casts and silent cast failures per day and field."""
    order_outcomes = _cast_outcomes(
        ORDER,
        {name: F.col(name) for name in AMOUNT_FIELDS}
        | {name: ORDER.time(name) for name in TIME_FIELDS},
    )
    line_outcomes = _cast_outcomes(
        LINE,
        {"quantity": LINE.integer("quantity")}
        | {name: F.col(name) for name in PRICE_FIELDS},
    )
    # Count order fields only on the order's first exploded row, and line fields on every valid line.
    pattern_counts = (
        explode_lines(
            valid(read_records(spark, data_dir)).withColumn("of_order", order_outcomes)
        )
        .select(
            *LINE_POSITION_COLUMNS,
            truncate_to_day("fetched_at").alias("day"),
            F.when(F.zeroifnull("line_pos") == 0, F.col("of_order")).alias("of_order"),
            F.when(F.isnull("reason"), line_outcomes).alias("of_line"),
        )
        .distinct()
        .groupBy("day", "of_order", "of_line")
        .count()
    )
    outcome_counts = (
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(name)
        for name in CAST_OUTCOMES
    )
    return (
        pattern_counts.select("day", "count", "of_order.*", "of_line.*")
        .unpivot(["day", "count"], None, "field", "outcome")
        .where("outcome IS NOT NULL")
        .groupBy("day", "field")
        .agg(*outcome_counts)
    )


def _cast_outcomes(source: JsonObject, cast_columns: dict[str, Column]) -> Column:
    """Return a struct with one of the ``CAST_OUTCOMES`` for each cast field."""
    outcomes = (
        F.when(source.is_null(name), "missing")
        .when(value.isNotNull(), "converted")
        .otherwise("failed")
        .alias(name)
        for name, value in cast_columns.items()
    )
    return F.struct(*outcomes)


def stored_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the stored orders from their raw JSON and list the mismatched columns.

    A payload that the load would reject is reported as ``raw_json``. A missing ``date_created``
    matches any stored value, because the load fills in a default.
    """
    columns = (*ID_MEMBERS, *STATE_COLUMNS)
    mismatched_columns = F.array(
        *(F.when(~F.equal_null(name, f"stored.{name}"), name) for name in columns)
    )
    reported_columns = F.when(F.isnull("reason"), mismatched_columns).otherwise(
        F.lit(["raw_json"])
    )
    return (
        read_table(spark, data_dir, "stored_orders")
        .select("seller_id", "raw_json", F.struct(*columns).alias("stored"))
        .transform(ORDER.parse)
        .transform(with_order_fields)
        .withColumn("date_created", F.coalesce("date_created", "stored.date_created"))
        .select(
            "stored.order_id",
            F.explode(reported_columns).alias("column_name"),
            "seller_id",
        )
        .where("column_name IS NOT NULL")
    )
