"""Order cancellation prediction.

A logistic regression uses the order amount, normalised per currency, and the historical cancellation
rates of similar orders. Features are limited to what is known when an order is placed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.columns import null_as_false
from salesflow.functions.times import time_literal
from salesflow.operators.running import with_running_totals
from salesflow.plans.sales.basics import IS_CANCELLED
from salesflow.sources.folders import scratch
from salesflow.sources.store import Store
from salesflow.sources.tables import read_table

logger = logging.getLogger(__name__)

# Categorical features to target-encode.
FACTORS = ("seller", "buyer", "kind", "time_of_day")
# Smoothing prior: add this many orders at the base rate to each category, so rare ones shrink towards it.
PRIOR_ORDERS = 40
# Training orders are encoded out-of-fold to prevent target leakage.
NUM_FOLDS = 5


def prepare_model_input(orders: DataFrame, fold: Column) -> DataFrame:
    """Select each order's id, label, fold and raw features."""
    return orders.select(
        "order_id",
        null_as_false(F.expr(IS_CANCELLED)).alias("cancelled"),
        fold.alias("fold"),
        F.xxhash64("currency_id").alias("market"),
        F.when(F.col("total_amount") > 0, F.ln("total_amount")).alias("log_amount"),
        F.isnotnull("pack_id").cast("double").alias("in_cart"),
        F.xxhash64("seller_id").alias("seller"),
        F.xxhash64("buyer_id").alias("buyer"),
        F.xxhash64("order_type").alias("kind"),
        # Currency is a proxy for the time zone.
        F.xxhash64("currency_id", F.floor(F.hour("date_created") / 3)).alias(
            "time_of_day"
        ),
    )


def compute_cancellation_lifts(
    training: DataFrame, factor: str, base_rate: float
) -> DataFrame:
    """Compute log(smoothed cancellation rate / base rate) per category and held-out fold.

    Fold ``NUM_FOLDS`` holds nothing out and is used to score new orders.
    """

    def log_lift(held_out_fold: int) -> Column:
        is_included = F.col("fold") != held_out_fold
        scaled_cancellations = F.count_if(is_included & F.col("cancelled")) / base_rate
        return F.ln(
            (scaled_cancellations + PRIOR_ORDERS)
            / (F.count_if(is_included) + PRIOR_ORDERS)
        )

    return training.groupBy(factor).agg(
        F.array(*map(log_lift, range(NUM_FOLDS + 1))).alias("lifts")
    )


def with_features(
    orders: DataFrame, read_lookup: Callable[[str], DataFrame]
) -> DataFrame:
    """Add the ``features`` vector to prepared orders. Unseen or missing values are treated as average.

    Each factor has its own materialized table, so Spark knows its size and broadcasts the small ones.
    """
    for factor in FACTORS:
        orders = (
            orders.join(read_lookup(f"cancellation_lifts_{factor}"), factor, "left")
            .withColumn(factor, F.zeroifnull(F.get("lifts", "fold")))
            .drop("lifts")
        )
    size = F.zeroifnull(F.col("log_amount") - F.col("usual_log_amount"))
    assembler = VectorAssembler(
        inputCols=[*FACTORS, "size", "in_cart"], outputCol="features"
    )
    return assembler.transform(
        orders.join(read_lookup("usual_amounts"), "market", "left").withColumn(
            "size", size
        )
    )


def train(store: Store, orders: DataFrame) -> None:
    """Fit the model on the orders and save it, with its lookup tables, in the store."""
    training = prepare_model_input(orders, fold=F.pmod(F.hash("order_id"), NUM_FOLDS))
    cancelled_count, total_count = training.select(
        F.count_if("cancelled"), F.count("*")
    ).first()
    base_rate = (cancelled_count + 1) / (total_count + 2)
    mean_log_amount = F.avg("log_amount").alias("usual_log_amount")
    with scratch(store.spark) as checkpoint:
        lookup_tables = {
            f"cancellation_lifts_{factor}": checkpoint(
                compute_cancellation_lifts(training, factor, base_rate)
            )
            for factor in FACTORS
        }
        lookup_tables["usual_amounts"] = checkpoint(
            training.groupBy("market").agg(mean_log_amount)
        )
        model_name = None
        if 0 < cancelled_count < total_count:
            label = F.col("cancelled").cast("double").alias("label")
            examples = checkpoint(
                with_features(training, lookup_tables.get).select("features", label)
            )
            model_dir = store.root.fresh("cancellation_model")
            LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples).save(
                model_dir.path
            )
            model_name = model_dir.name
        store.publish(
            lookup_tables,
            cancellation_model=model_name,
            cancellation_base_rate=base_rate,
        )


def score(store: Store, orders: DataFrame) -> DataFrame:
    """Predict each order's ``risk`` with the saved model, or use the base rate if training had one class."""
    df = prepare_model_input(orders, fold=F.lit(NUM_FOLDS))
    risk = F.lit(store.notes["cancellation_base_rate"])
    if model_name := store.notes["cancellation_model"]:
        model = LogisticRegressionModel.load((store.root / model_name).path)
        df = model.transform(with_features(df, store.read))
        risk = F.round(vector_to_array("probability")[1], 9)
    return df.select("order_id", "cancelled", risk.alias("risk"))


def area_under_curve(scores: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a cancelled order outranks a non-cancelled one (ties count half)."""
    positives = F.count_if("cancelled").alias("lost")
    negatives = F.count_if(~F.col("cancelled")).alias("kept")
    with scratch(scores.sparkSession) as checkpoint:
        counts = with_running_totals(
            scores.groupBy("risk").agg(positives, negatives),
            [],
            ["risk"],
            checkpoint,
            up_to=F.col("kept"),
        )
        concordant_pairs = F.sum(F.col("lost") * (F.col("up_to") - F.col("kept") / 2))
        return counts.select(
            F.try_divide(concordant_pairs, F.sum("lost").cast("double") * F.sum("kept"))
        ).first()[0]


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Train on orders before the cutoff and predict the cancellation risk of later orders.

    The ROC AUC on the later orders is saved in the commit metadata as ``cancellation_auc``.
    """
    store = Store(spark, out_dir)
    orders = read_table(spark, data_dir, "stored_orders")
    is_before_cutoff = F.col("date_created") < time_literal(cutoff)
    train(store, orders.where(is_before_cutoff))
    store.publish({"cancellation_risks": score(store, orders.where(~is_before_cutoff))})
    risks = store.read("cancellation_risks")
    auc = area_under_curve(risks)
    store.publish({}, cancellation_auc=auc)
    logger.info("area under the ROC curve: %s", auc)
    return risks
