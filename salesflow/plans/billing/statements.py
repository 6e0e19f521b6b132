"""Build billing statements that compare each seller's sales with marketplace charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.money import money_difference, sum_money
from salesflow.functions.times import truncate_to_month
from salesflow.operators.groups import union_all
from salesflow.plans.billing.charges import parse_charge_rows, get_latest_charges
from salesflow.plans.sales.basics import read_sales
from salesflow.sources.tables import read_table

# Maps each known charge type to its statement column.
CHARGE_COLUMNS = {
    "sale_fee": "sale_fees",
    "shipping": "shipping",
    "advertising": "advertising",
    "fee_refund": "fee_refunds",
}


def seller_billing_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each seller's revenue and charges by month and currency.

    ``net`` is null for months with no charges, since their costs are unknown.
    """
    charge_rows = parse_charge_rows(read_table(spark, data_dir, "report_responses"))
    charges = (
        get_latest_charges(
            charge_rows,
            "report_id",
            "charged_at",
            "charge_type",
            "amount",
            "currency_id",
        )
        .join(read_table(spark, data_dir, "report_runs"), "report_id")
        .select(
            "seller_id",
            truncate_to_month("charged_at").alias("month"),
            "currency_id",
            "charge_type",
            "amount",
        )
    )
    sales = read_sales(spark, data_dir).select(
        "seller_id", "month", "currency_id", "order_id", "total_amount"
    )
    charge_type = F.col("charge_type")
    amount = F.col("amount")
    return (
        union_all(sales, charges)
        .groupBy("seller_id", "month", "currency_id")
        .agg(
            F.count("order_id").alias("sale_count"),
            sum_money("total_amount").alias("revenue"),
            F.count(amount).alias("charge_count"),
            *(
                sum_money(F.when(charge_type == name, amount)).alias(column)
                for name, column in CHARGE_COLUMNS.items()
            ),
            sum_money(
                F.when(~null_as_false(charge_type.isin(*CHARGE_COLUMNS)), amount)
            ).alias("other_charges"),
            money_difference(sum_money("total_amount"), F.try_sum(amount)).alias("net"),
        )
    )
