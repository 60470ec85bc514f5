"""Predict whether an order is high-cost from the customer's order history."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.times import utc_midnight
from waybook.operators.joins import salted_join
from waybook.plans.listing import ORDER_INPUTS
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Source, open_tables

# Clip log(cost / threshold) to this magnitude, a factor of about 55 in either direction.
MAX_LOG_DISTANCE = 4.0
MIN_VARIANCE = 0.01

# With this scale, the logistic function approximates the standard normal CDF to within 0.01.
PROBIT_TO_LOGIT_SCALE = 1.702


def high_cost_probability(
    spark: SparkSession,
    source: Source,
    train_before: date = date(2025, 7, 1),
    threshold: Amount = HIGH_COST,
) -> DataFrame:
    """Estimate the probability that an order is high-cost, including orders with a missing cost.

    Trains on orders with a known cost placed before `train_before` and scores all others. Log costs
    are modelled as varying around a per-customer mean, shrunk toward the global mean. Shrinkage is
    stronger for customers with fewer orders, so unseen customers get the baseline probability.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    orders_df = open_tables(
        spark, source, *ORDER_INPUTS, "sales_orders.ordered_at"
    ).sales_orders
    is_training = F.col("cost").isNotNull() & (
        F.col("ordered_at") < utc_midnight(train_before)
    )

    cost_ratio = F.greatest(
        F.col("cost") / float(threshold), F.lit(math.exp(-MAX_LOG_DISTANCE))
    )
    log_ratio = F.least(F.log(cost_ratio), F.lit(MAX_LOG_DISTANCE))
    by_customer = orders_df.filter(is_training).groupBy("customer_id")
    customer_stats_df = checkpoint(
        by_customer.agg(
            F.count("*").alias("n"),
            F.avg(log_ratio).alias("mean"),
            F.var_pop(log_ratio).alias("var"),
        )
    )
    global_mean, within_var, between_var = _estimate_variance_components(
        customer_stats_df
    )

    n = F.zeroifnull("n")
    customer_weight = n / (n + within_var / between_var)
    posterior_mean = global_mean + customer_weight * (
        F.zeroifnull("mean") - global_mean
    )
    predictive_std = F.sqrt(within_var + (1 - customer_weight) * between_var)
    scoring_df = orders_df.filter(~is_training.eqNullSafe(True)).select(
        F.col("id").alias("order_id"),
        "customer_id",
        "ordered_at",
        is_high_cost(threshold).alias("high_cost"),
    )
    probability = 1 / (
        1 + F.exp(-PROBIT_TO_LOGIT_SCALE * posterior_mean / predictive_std)
    )
    return salted_join(scoring_df, customer_stats_df, "customer_id", "left").select(
        *scoring_df.columns, probability.alias("probability")
    )


def _estimate_variance_components(
    customer_stats_df: DataFrame,
) -> tuple[float, float, float]:
    """Return the mean of customer means and the within- and between-customer variances."""
    moments = customer_stats_df.selectExpr(
        "coalesce(avg(mean), 0.0) AS overall",
        "coalesce(try_divide(sum(var * n), sum(n - 1)), 1.0) AS within",
        "coalesce(var_pop(mean), 0.0) AS of_means",
        "coalesce(avg(1 / n), 0.0) AS noise_share",
    ).first()
    between_var = moments.of_means - moments.within * moments.noise_share
    return (
        moments.overall,
        max(moments.within, MIN_VARIANCE),
        max(between_var, MIN_VARIANCE),
    )
