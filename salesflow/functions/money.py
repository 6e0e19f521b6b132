"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.columns import ColumnOrName
from salesflow.schemas import MONEY_TOTAL


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum amounts, ignoring nulls. Return 0 if there are no values."""
    return total_or_zero(F.try_sum(amount))


def sum_money_strict(amount: ColumnOrName) -> Column:
    """Aggregate function: sum amounts, returning null if any amount is null."""
    return F.when(F.count(amount) == F.count("*"), F.try_sum(amount)).cast(MONEY_TOTAL)


def total_or_zero(total: Column) -> Column:
    """Cast a total to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def money_difference(total: ColumnOrName, other: ColumnOrName) -> Column:
    """Return ``total - other`` as ``MONEY_TOTAL``."""
    return F.try_subtract(total, other).cast(MONEY_TOTAL)


def multiply_by_quantity(amount_per_unit: ColumnOrName) -> Column:
    """Multiply a per-unit amount by the line item's ``quantity``."""
    return F.try_multiply(amount_per_unit, "quantity")
