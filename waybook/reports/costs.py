"""Order cost reports that avoid double-counting the cost of orders with multiple shipments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import (
    COST_SUM_TYPE,
    HIGH_COST,
    Amount,
    split_evenly,
    is_high_cost,
)
from waybook.operators.frames import union_by_name
from waybook.operators.joins import broadcast_if_few, salted_join, splittable_join
from waybook.operators.ordering import add_group_row_number
from waybook.operators.percentiles import exact_percentile
from waybook.plans.listing import (
    LISTING_INPUTS,
    ORDER_INPUTS,
    SHIPMENT_KEY,
    SHIPMENT_INPUTS,
    orders,
)
from waybook.plans.weights import get_listed_orders, get_shipped_orders
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Source, open_tables


def order_cost_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each order's cost evenly across its shipments, so that the amounts are additive.

    Duplicate order ids use their maximum cost. Shipments are numbered by time, locality and
    address, and any remainder goes to the first ones.
    """
    tables = open_tables(spark, source, *ORDER_INPUTS, *SHIPMENT_INPUTS)
    costs = orders(tables).groupBy("order_id").agg(F.max("cost").alias("cost"))
    shipments = tables.shipments.filter("order_id IS NOT NULL").select(*SHIPMENT_KEY)
    sort_keys = [
        F.asc_nulls_last(column) for column in ("shipped_at", "locality_id", "address")
    ]
    allocated_cost = split_evenly(F.col("cost"), F.col("position"), F.col("group_size"))
    return add_group_row_number(shipments, ["order_id"], sort_keys, costs).select(
        "order_id",
        F.col("position").alias("shipment_no"),
        "locality_id",
        "address",
        "shipped_at",
        allocated_cost.alias("allocated_cost"),
    )


def customer_shipping_summary(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Aggregate the listing by customer: row and order counts, total cost and latest address."""
    tables = open_tables(spark, source, *LISTING_INPUTS, "shipments.shipped_at")
    # The minimum of this struct is the latest delivery, with ties broken by smallest address.
    delivery = F.expr(
        "IF(shipped_at IS NOT NULL AND address IS NOT NULL,"
        " struct(-unix_micros(shipped_at) AS age, address), NULL)"
    )
    shipment_stats = tables.shipments.groupBy("order_id").agg(
        F.count("*").alias("shipments"),
        F.max("shipped_at").alias("shipped_at"),
        F.min(delivery).alias("delivery"),
    )
    customer_orders = (
        get_listed_orders(tables)
        .groupBy("order_id", "customer_id")
        .agg(
            F.sum("weight").alias("weight"),
            F.max("cost").alias("cost"),
            F.sum_distinct("cost").alias("order_cost"),
        )
    )
    return (
        salted_join(
            customer_orders, shipment_stats, "order_id", left_like=orders(tables)
        )
        .groupBy("customer_id")
        .agg(
            F.expr("sum(shipments * weight)").alias("listing_rows"),
            F.count("*").alias("order_count"),
            F.count_if(is_high_cost(threshold)).alias("high_cost_orders"),
            F.sum("order_cost").cast(COST_SUM_TYPE).alias("order_cost"),
            F.max("shipped_at").alias("last_shipped_at"),
            F.min("delivery")["address"].alias("last_address"),
        )
    )


def cost_threshold_sweep(
    spark: SparkSession, source: Source, step: int = 1000, max_threshold: int = 100_000
) -> DataFrame:
    """Compute the size of the high-cost report at each threshold from 0 to `max_threshold`.

    Each row, order and customer is counted once, bucketed by how many thresholds its maximum cost
    exceeds. Only this small histogram is then exploded across the thresholds.
    """
    if step < 1 or max_threshold < 0:
        raise ValueError("step must be positive and highest must not be negative")
    tables = open_tables(spark, source, *LISTING_INPUTS)
    bucket = F.expr(
        f"least(greatest(ceil(cost / {step:d}), 0), {max_threshold // step + 1:d})"
    )
    bucketed = checkpoint(
        get_shipped_orders(tables).withColumn("exceeded", bucket).drop("cost")
    )

    def get_max_buckets(key: str, count_column: str) -> DataFrame:
        max_buckets = bucketed.groupBy(key).agg(F.max("exceeded").alias("exceeded"))
        return max_buckets.selectExpr("exceeded", f"1L AS {count_column}")

    # The row of zeros keeps every threshold in the result when the listing is empty.
    zero_row = spark.sql(
        "SELECT 0L AS exceeded, 0L AS weight, 0L AS orders, 0L AS customers"
    )
    per_key = [
        get_max_buckets("order_id", "orders"),
        get_max_buckets("customer_id", "customers"),
    ]
    histogram = (
        union_by_name([zero_row, bucketed.select("exceeded", "weight"), *per_key])
        .groupBy("exceeded")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "orders", "customers")))
    )

    def sum_above_threshold(measure: str) -> Column:
        return F.expr(f"sum(IF(threshold < exceeded * {step:d}, {measure}, 0))")

    return (
        histogram.withColumn(
            "threshold", F.expr(f"explode(sequence(0L, {max_threshold:d}L, {step:d}L))")
        )
        .groupBy("threshold")
        .agg(
            sum_above_threshold("weight").alias("rows_above"),
            sum_above_threshold("orders").alias("orders_above"),
            sum_above_threshold("customers").alias("customers_above"),
            F.try_divide(sum_above_threshold("weight"), F.sum("weight")).alias(
                "row_share"
            ),
        )
    )


def locality_cost_outliers(
    spark: SparkSession, source: Source, percentile: int = 95
) -> DataFrame:
    """Find orders whose cost exceeds the exact `percentile` for their destination locality.

    Orders are deduplicated per locality and cost. The percentile is discrete, not interpolated.
    """
    tables = open_tables(spark, source, *LISTING_INPUTS, "shipments.locality_id")
    costs = get_listed_orders(tables).select("order_id", "cost").dropna().distinct()
    destinations = (
        tables.shipments.select("order_id", "locality_id").dropna().distinct()
    )
    locality_costs = checkpoint(splittable_join(destinations, costs, "order_id"))
    cutoffs = exact_percentile(
        locality_costs, "locality_id", "cost", percentile
    ).selectExpr("locality_id", "percentile AS cost_limit", "group_size AS entry_count")
    joined = splittable_join(locality_costs, broadcast_if_few(cutoffs), "locality_id")
    return joined.filter("cost > cost_limit")
