"""Test approximate aggregates against exact results, models against holdout data, and report reruns."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from salesflow.plans.models.cancellations import cancellation_risk
from salesflow.plans.models.demand import forecast_market_demand, seller_demand_forecast
from salesflow.plans.models.segments import buyer_segments
from salesflow.plans.sales import estimates
from salesflow.plans.sales.revenue import daily_seller_sales
from salesflow.sources.store import Store
from tests.brute_force import EXPECTED, Tables
from tests.brute_force.tables import group_by_key
from tests.support import START, assert_same_rows, values


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sales(data_dir, required_column="order_id"):
    for order in Tables(data_dir).stored_orders:
        if (order["status"] or "").lower() == "paid" and order[
            required_column
        ] is not None:
            day = order["date_created"].date()
            yield order | {"day": day, "month": day.replace(day=1), None: None}


def stored(order_id, days_ago, **columns):
    created = START - timedelta(days=days_ago)
    return {
        "order_id": order_id,
        "seller_id": 7,
        "status": "paid",
        "date_created": created,
        **columns,
    }


def test_buyer_counts_are_within_five_percent(spark, data_dir):
    levels = {"seller_month": ("seller_id", "month"), "seller": ("seller_id", None)}
    levels |= {"month": (None, "month"), "all": (None, None)}
    orders = list(sales(data_dir, "buyer_id"))
    groups = {
        (level, *key): rows
        for level in levels
        for key, rows in group_by_key(orders, *levels[level]).items()
    }
    actual = estimates.approx_distinct_buyers(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for row in actual:
        exact_buyers = len({order["buyer_id"] for order in groups[row[:3]]})
        assert row.sale_count == len(groups[row[:3]])
        assert row.buyers >= 1 and abs(row.buyers - exact_buyers) <= max(
            0.05 * exact_buyers, 3
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = group_by_key(sales(data_dir, "total_amount"), "currency_id", "month")
    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for row in actual:
        amounts = sorted(order["total_amount"] for order in groups[row[:2]])
        count = len(amounts)
        assert row.sale_count == count and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_frequent_listings_are_all_found(spark, data_dir, share):
    exact_counts = Counter(
        line["item_id"] for line in EXPECTED["order_items_explode"](Tables(data_dir))
    )
    tolerance = share / 2 * exact_counts.total()
    actual = estimates.approx_frequent_listings(spark, data_dir, share).collect()
    assert {row.item_id for row in actual} >= {
        item for item in exact_counts if exact_counts[item] >= 2 * tolerance
    }
    for row in actual:
        assert (
            row.total_lines == exact_counts.total()
            and exact_counts[row.item_id] >= tolerance
        )
        assert abs(row.estimated_lines - exact_counts[row.item_id]) <= tolerance


@pytest.mark.parametrize(
    ("folder", "least"), [("large_sample_dir", 0.70), ("sample_dir", 0.62)]
)
def test_cancellation_risk_meets_minimum_holdout_auc(
    spark, request, out_dir, folder, least
):
    scores = cancellation_risk(
        spark, request.getfixturevalue(folder), out_dir
    ).toPandas()
    num_cancelled = scores.cancelled.sum()
    auc = (scores.risk.rank()[scores.cancelled].mean() - (num_cancelled + 1) / 2) / (
        len(scores) - num_cancelled
    )
    assert scores.risk.between(0, 1).all() and auc >= least
    assert Store(spark, out_dir).notes["cancellation_auc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_cancellation_risk_has_no_target_leakage(spark, odd_dir, given):
    orders = Tables(odd_dir).stored_orders
    train = [
        order for order in orders if order["date_created"].date() < date(2025, 11, 1)
    ]
    post_order_fields = {
        "status": "cancelled",
        "paid_amount": Decimal(1),
        "raw_json": None,
    }
    holdout = [order | post_order_fields for order in orders if order not in train][::2]
    original = dict(values(cancellation_risk(spark, odd_dir), "order_id", "risk"))
    rescored = values(
        cancellation_risk(spark, given(stored_orders=train + holdout)),
        "order_id",
        "risk",
    )
    assert len(original) == len(orders) - len(train)
    assert rescored == [
        (order["order_id"], original[order["order_id"]]) for order in holdout
    ]


def test_cancellation_risk_uses_default_without_training_data(spark, given):
    assert values(
        cancellation_risk(spark, given(stored_orders=[stored(1, 0)])), "risk"
    ) == [0.5]


def test_forecast_outperforms_both_baselines(spark, data_dir, out_dir):
    cutoff = date(2025, 11, 10)
    counts = Counter(
        (order["seller_id"], (order["day"] - cutoff).days) for order in sales(data_dir)
    )
    sellers = sorted({seller for seller, day in counts if day < 0})
    grid = [(seller, day) for seller in sellers for day in range(14)]
    rows = values(
        seller_demand_forecast(spark, data_dir, out_dir),
        "seller_id",
        "day",
        "actual",
        "forecast",
    )
    assert [row[:3] for row in rows] == [
        (s, cutoff + timedelta(d), counts[s, d]) for s, d in grid
    ]
    actual, forecast = (np.array([row[n] for row in rows], float) for n in (2, 3))
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if actual.sum() >= 1000:
        last_week = [counts[seller, day % 7 - 7] for seller, day in grid]
        predictions = {"forecast": forecast, "always_zero": 0, "last_week": last_week}
        mse = {
            name: np.mean((actual - predicted) ** 2)
            for name, predicted in predictions.items()
        }
        assert mse["forecast"] <= 0.8 * min(mse["always_zero"], mse["last_week"])
        assert Store(spark, out_dir).notes["forecast_errors"] == pytest.approx(mse)


def test_forecast_has_no_lookahead_bias(spark, odd_dir, given):
    history = [order for order in sales(odd_dir) if order["day"] < date(2025, 11, 10)]
    past_only_df, full_df = (
        seller_demand_forecast(spark, path)
        for path in (given(stored_orders=history), odd_dir)
    )
    assert values(past_only_df, "seller_id", "day", "forecast") == values(
        full_df, "seller_id", "day", "forecast"
    )


def test_market_forecast_preserves_trend_and_weekly_seasonality():
    weekly_pattern = np.array([2, 1, 1, 1, 1, 1, 0])
    history = np.concatenate([weekly_pattern * level for level in (0, 0, 10, 10, 10)])
    assert forecast_market_demand(history, 8) == pytest.approx(
        [*weekly_pattern * 10, 20]
    )
    assert forecast_market_demand(np.repeat([7.0, 14, 21], 7), 4)[3] == pytest.approx(
        28
    )


def test_older_weeks_have_lower_but_nonzero_weight():
    baseline = np.full(30 * 7, 10.0)
    spike = np.zeros(30 * 7)
    spike[0] = 70
    old, recent = (
        forecast_market_demand(baseline + np.roll(spike, days), 2)
        for days in (0, 28 * 7)
    )
    assert 1 < old[0] / old[1] < recent[0] / recent[1]


def test_segments_explain_most_of_the_variance(spark, data_dir):
    orders = list(sales(data_dir, "buyer_id"))
    positive_amount_orders = [
        order for order in orders if (order["total_amount"] or 0) > 0
    ]
    for rows in group_by_key(positive_amount_orders, "currency_id").values():
        mean = sum(row["total_amount"] for row in rows) / len(rows)
        for row in rows:
            row["spend"] = row["total_amount"] / mean
    expected = [
        {
            "buyer_id": buyer_id,
            "recency_days": max(
                (START.date() - max(row["day"] for row in rows)).days, 0
            ),
            "sale_count": len(rows),
            "spend": float(sum(row.get("spend", 0) for row in rows)),
        }
        for buyer_id, rows in group_by_key(orders, "buyer_id").items()
    ]
    result = buyer_segments(spark, data_dir)
    assert_same_rows(result.drop("segment"), expected)
    buyers = result.toPandas()
    features = ["recency_days", "sale_count", "spend"]
    assert (buyers.groupby(features).segment.nunique() == 1).all()
    assert buyers.segment.between(0, 4).all()
    if len(buyers) >= 1000:
        log_features = np.log1p(buyers[features])
        scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
        squared_residuals = (
            scaled - scaled.groupby(buyers.segment).transform("mean")
        ) ** 2
        assert (
            buyers.segment.nunique() == 5 and squared_residuals.to_numpy().mean() <= 0.4
        )


def test_buyers_with_identical_features_share_one_segment(spark, given):
    data_dir = given(stored_orders=[stored(n, 1, buyer_id=n) for n in range(3)])
    assert values(buyer_segments(spark, data_dir), "segment") == [0, 0, 0]


def test_daily_report_rerun_overwrites_only_reprocessed_days(spark, given, out_dir):
    daily_seller_sales(
        spark, given(stored_orders=[stored(1, 2), stored(2, 1, seller_id=8)]), out_dir
    )
    report = daily_seller_sales(
        spark, given(stored_orders=[stored(3, 1), stored(4, 1)]), out_dir
    )
    assert values(report, "day(day)", "seller_id", "sale_count") == [
        (29, 7, 1),
        (30, 7, 2),
    ]
