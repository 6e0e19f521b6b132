"""Daily sales count forecasts per seller.

Most sellers have too few sales to estimate their own trend or weekly seasonality. Both are therefore
fitted on the whole market, and the forecast is allocated to sellers by recent market share.
"""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans.sales.basics import DAYS_PER_WEEK, read_sales
from salesflow.sources.store import Store

logger = logging.getLogger(__name__)

# The full history is used, with weights that decay exponentially with age.
TREND_HALF_LIFE_DAYS = 42
SHARE_HALF_LIFE_DAYS = 60


def forecast_market_demand(history: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast daily counts as a linear trend times a weekday factor. ``history`` must span whole weeks."""
    weeks = history.reshape(-1, DAYS_PER_WEEK)
    weeks = weeks[weeks.sum(axis=1).cumsum() > 0]
    if not len(weeks):
        return np.zeros(horizon_days)
    week_midpoints = (
        np.arange(len(weeks)) - len(weeks)
    ) * DAYS_PER_WEEK + DAYS_PER_WEEK // 2
    weights = 2.0 ** (week_midpoints / TREND_HALF_LIFE_DAYS)
    trend = np.polyfit(
        week_midpoints,
        weeks.mean(axis=1),
        deg=1 if len(weeks) > 2 else 0,
        w=np.sqrt(weights),
    )
    days = np.arange(horizon_days)
    weekly_profile = weights @ weeks
    weekday_factors = weekly_profile / (weekly_profile.mean() or 1)
    return np.polyval(trend, days).clip(min=0) * weekday_factors[days % DAYS_PER_WEEK]


def forecast_sales(sales: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` counts from the cutoff on, per seller with earlier sales.

    ``last_week`` is the seller's count on the same weekday in the week before the cutoff.
    """
    if horizon_days < 1:
        raise ValueError("the horizon must be at least one day")
    offset, counts = F.col("ahead"), F.col("counts")
    weighted_sales = sales.withColumn(
        "ahead", F.datediff("day", F.lit(cutoff))
    ).withColumn("weight", F.when(offset < 0, F.pow(2, offset / SHARE_HALF_LIFE_DAYS)))
    rates = F.lit(_forecast_sales_per_weight(weighted_sales, horizon_days))
    # Days before the last week only contribute their weight, so collapse them into one row per seller.
    binned = weighted_sales.where(offset < horizon_days).withColumn(
        "ahead", F.greatest(offset, F.lit(-DAYS_PER_WEEK - 1))
    )
    sales_by_day = F.map_from_entries(F.collect_list(F.struct("ahead", "sales")))
    return (
        _aggregate_daily_totals(binned, "seller_id")
        .groupBy("seller_id")
        .agg(F.sum("weight").alias("weight"), sales_by_day.alias("counts"))
        .where("weight IS NOT NULL")
        .select("*", F.posexplode(rates).alias("ahead", "rate"))
        .select(
            "seller_id",
            F.date_add(F.lit(cutoff), offset).alias("day"),
            F.zeroifnull(counts[offset]).alias("actual"),
            F.round(F.col("weight") * F.col("rate"), 6).alias("forecast"),
            F.zeroifnull(counts[offset % DAYS_PER_WEEK - DAYS_PER_WEEK]).alias(
                "last_week"
            ),
        )
    )


def _forecast_sales_per_weight(
    weighted_sales: DataFrame, horizon_days: int
) -> list[float]:
    """Return the daily market forecast divided by the total weight of sales before the cutoff."""
    daily_totals = _aggregate_daily_totals(weighted_sales.where("ahead < 0")).collect()
    num_weeks = -(min((row.ahead for row in daily_totals), default=0) // DAYS_PER_WEEK)
    history = np.zeros(num_weeks * DAYS_PER_WEEK)
    history[[row.ahead for row in daily_totals]] = [row.sales for row in daily_totals]
    total_weight = sum(row.weight for row in daily_totals) or 1
    return (forecast_market_demand(history, horizon_days) / total_weight).tolist()


def _aggregate_daily_totals(weighted_sales: DataFrame, *group_keys: str) -> DataFrame:
    """Count sales and sum their weights per day and grouping key."""
    return weighted_sales.groupBy(*group_keys, "ahead").agg(
        F.count("*").alias("sales"), F.sum("weight").alias("weight")
    )


def seller_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 11, 10),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each seller's daily sales from the cutoff on and return them with the actuals.

    The commit metadata entry ``forecast_errors`` holds the mean squared error of the forecast and of
    two baselines: always predicting 0 and repeating the last week.
    """
    store = Store(spark, out_dir)
    forecast = forecast_sales(read_sales(spark, data_dir), cutoff, horizon_days)
    forecast = store.publish({"demand_forecast": forecast}).read("demand_forecast")
    predictions = {
        "forecast": F.col("forecast"),
        "always_zero": 0,
        "last_week": F.col("last_week"),
    }
    errors = (
        F.avg((F.col("actual") - prediction) ** 2).alias(name)
        for name, prediction in predictions.items()
    )
    store.publish({}, forecast_errors=forecast.select(*errors).first().asDict())
    logger.info("mean squared errors: %s", store.notes["forecast_errors"])
    return forecast.drop("last_week")
