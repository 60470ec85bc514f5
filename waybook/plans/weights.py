"""Count listing rows without materializing the joins.

An id that occurs m times in one table and n times in the next yields m x n listing rows. Jobs that
only need counts pre-aggregate each side and multiply the results, so their cost stays proportional
to the input size regardless of join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.operators.joins import broadcast_if_small, salted_join
from waybook.plans.listing import (
    customers,
    localities,
    orders,
    provinces,
    shipments,
    join_shipments,
    join_geography,
)
from waybook.sources.tables import Tables


def get_listed_orders(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return order rows with a matching customer. Each yields `weight` listing rows per shipment."""
    customer_counts = (
        customers(tables).groupBy("customer_id").agg(F.count("*").alias("weight"))
    )
    orders_with_id = orders(tables, *extra_cols).filter("order_id IS NOT NULL")
    sized_by = tables.sales_orders, tables.customers
    return salted_join(
        orders_with_id, customer_counts, "customer_id", sized_by=sized_by
    )


def get_shipped_orders(tables: Tables) -> DataFrame:
    """Return order rows that appear in the listing, with their listing row count as `weight`."""
    shipment_counts = shipments(tables).groupBy("order_id").count()
    listed_orders = get_listed_orders(tables)
    sized_by = (tables.sales_orders, tables.shipments)
    shipped = salted_join(
        listed_orders,
        shipment_counts,
        "order_id",
        left_like=orders(tables),
        sized_by=sized_by,
    )
    return shipped.selectExpr(
        "order_id", "customer_id", "cost", "weight * count AS weight"
    )


def compute_order_weights(tables: Tables, threshold: Amount = HIGH_COST) -> DataFrame:
    """Compute the maximum `cost` and the listing rows per shipment for each listed order id.

    `weight` counts all of those rows, `costed_weight` those with a non-null cost, and
    `high_cost_weight` those above the threshold.
    """
    weight = F.col("weight")
    return (
        get_listed_orders(tables)
        .groupBy("order_id")
        .agg(
            F.max("cost").alias("cost"),
            F.sum(weight).alias("weight"),
            F.sum(F.when(F.col("cost").isNotNull(), weight).otherwise(0)).alias(
                "costed_weight"
            ),
            F.sum(F.when(is_high_cost(threshold), weight).otherwise(0)).alias(
                "high_cost_weight"
            ),
        )
    )


def get_weighted_geo_shipments(
    tables: Tables, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Return one row per listed shipment and locality/province match, with its order's weights."""
    weighted_shipments = join_shipments(
        compute_order_weights(tables, threshold), tables, grouped=True
    )
    return join_geography(weighted_shipments, tables)


def compute_locality_weights(tables: Tables) -> DataFrame:
    """Count locality/province matches per locality id as `places` (0 if no province matches)."""
    known_provinces = provinces(tables).withColumn("known", F.lit(True))
    weights = (
        localities(tables)
        .join(known_provinces, "province_id", "left")
        .groupBy("locality_id")
        .agg(F.count("known").alias("places"))
    )
    return broadcast_if_small(weights, no_larger_than=tables.localities)
