"""Parse charges from downloaded CSV reports and reconcile them with order line fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.csv_text import split_csv_blocks, parse_csv_fields, csv_rows
from salesflow.functions.money import (
    multiply_by_quantity,
    money_difference,
    sum_money,
    sum_money_strict,
)
from salesflow.functions.responses import fails
from salesflow.functions.text import to_decimal, to_integer
from salesflow.functions.times import parse_timestamp
from salesflow.operators.groups import last_per_key
from salesflow.operators.nested import explode_list, with_computed_once
from salesflow.plans.billing.answers import RESPONSE_ORDER
from salesflow.plans.sales.basics import read_current_lines
from salesflow.sources.folders import scratch
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table

# Expected CSV header of a charge file.
CHARGE_FIELDS = (
    "charge_id",
    "charged_at",
    "order_id",
    "item_id",
    "charge_type",
    "description",
    "amount",
    "currency_id",
)
_HEADER_PATTERN = r"\A\x{FEFF}?" + ",".join(CHARGE_FIELDS) + r"(?:\r?\n|\z)"
_ROW_ORDER = (*RESPONSE_ORDER, "row_no")
_ROWS_PER_BLOCK = 1000


def parse_charge_rows(responses: DataFrame) -> DataFrame:
    """Parse typed rows from every valid UTF-8 file that starts with the charge file header.

    Invalid rows get a rejection ``reason`` and keep their raw text in ``bad_row``. Files are
    deduplicated block by block, which also distributes a very large file's rows across all tasks.
    """
    text = F.try_validate_utf8(F.col("file_bytes").cast("string"))
    files = responses.where(F.isnotnull("file_bytes") & ~fails("http_status"))
    fields = {name: F.get("fields", index) for index, name in enumerate(CHARGE_FIELDS)}
    fields |= {
        "charge_id": to_integer(fields["charge_id"]),
        "charged_at": parse_timestamp(fields["charged_at"]),
        "order_id": to_integer(fields["order_id"]),
        "amount": to_decimal(fields["amount"]),
    }
    rejection_reason = (
        F.when(F.size("fields") != len(CHARGE_FIELDS), "field_count")
        .when(F.isnull("charge_id"), "bad_charge_id")
        .when(F.isnull("amount"), "bad_amount")
    )
    blocks = explode_list(
        files,
        split_csv_blocks(F.when(text.rlike(_HEADER_PATTERN), text), _ROWS_PER_BLOCK),
        "block_no",
        "block",
    )
    blocks = blocks.select("report_id", *RESPONSE_ORDER, "block_no", "block").distinct()
    row_no = F.col("block_no") * _ROWS_PER_BLOCK + F.col("place")
    return (
        explode_list(blocks, csv_rows("block"), "place", "row")
        .select("report_id", *RESPONSE_ORDER, row_no.alias("row_no"), "row")
        .where("row_no > 0")
        .transform(with_computed_once, fields=parse_csv_fields("row"))
        .withColumns(fields)
        .withColumn("reason", rejection_reason)
        .withColumn("bad_row", F.when(F.isnotnull("reason"), F.col("row")))
        .drop("row", "fields")
    )


def get_latest_charges(charge_rows: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate by ``charge_id``, keeping the latest valid row since later files may contain corrections."""
    valid_rows = charge_rows.where("reason IS NULL").select(
        "charge_id", *fields, *_ROW_ORDER
    )
    occurrence_count = F.count("*").alias("sightings")
    return last_per_key(valid_rows, ["charge_id"], _ROW_ORDER, occurrence_count).drop(
        *_ROW_ORDER
    )


def read_sale_fees(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the sale fee charges that reference an order, with their amount and the requested fields."""
    charge_rows = parse_charge_rows(read_table(spark, data_dir, "report_responses"))
    charges = get_latest_charges(
        charge_rows, "charge_type", "order_id", "amount", *fields
    )
    return charges.where("charge_type = 'sale_fee' AND order_id IS NOT NULL")


def billing_charges_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load downloaded CSV reports into the charges table and quarantine invalid rows."""
    store = Store(spark, out_dir)
    sellers = read_table(spark, data_dir, "report_runs").select(
        "report_id", "seller_id"
    )
    detail_columns = ("report_id", *CHARGE_FIELDS[1:])
    with scratch(spark) as materialize:
        charge_rows = materialize(
            parse_charge_rows(read_table(spark, data_dir, "report_responses"))
        )
        charges = get_latest_charges(charge_rows, *detail_columns).join(
            sellers, "report_id", "left"
        )
        store.publish(
            {
                "charges": charges.select(
                    "charge_id", "seller_id", *detail_columns, "sightings"
                ),
                "rejected_charge_rows": charge_rows.where("reason IS NOT NULL").select(
                    "report_id", "response_id", "row_no", "reason", "bad_row"
                ),
            }
        )
    return store.read("charges")


def billing_fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed sale fees with the fees on the stored order lines."""
    # A struct join key makes the join null-safe, so null currencies match.
    join_key = F.struct("order_id", "item_id", "currency_id").alias("line")
    billed = (
        read_sale_fees(spark, data_dir, "item_id", "currency_id")
        .where("item_id IS NOT NULL")
        .groupBy(join_key)
        .agg(F.count("*").alias("charges"), sum_money("amount").alias("billed"))
    )
    expected = (
        read_current_lines(spark, data_dir, "currency_id", "sale_fee", "quantity")
        .groupBy(join_key)
        .agg(
            F.count("*").alias("line_count"),
            sum_money_strict(multiply_by_quantity("sale_fee")).alias("expected"),
        )
    )
    reconciliation_status = (
        F.when(F.isnull("line_count"), "no_line")
        .when(F.isnull("expected"), "fee_unknown")
        .when(F.col("billed") > F.col("expected"), "overbilled")
        .when(F.col("billed") < F.col("expected"), "underbilled")
        .otherwise("match")
    )
    return billed.join(expected, "line", "left").select(
        "line.*",
        "charges",
        "billed",
        "expected",
        money_difference("billed", "expected").alias("difference"),
        reconciliation_status.alias("verdict"),
    )
