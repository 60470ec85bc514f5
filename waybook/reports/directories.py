"""Simple reports on a single table or on one of the listing's four joins.

As in the listing, null and unmatched join keys drop rows, and duplicate keys multiply them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.operators.joins import salted_join
from waybook.plans.listing import (
    CUSTOMER_INPUTS,
    DESTINATION_INPUTS,
    LOCALITY_INPUTS,
    ORDER_INPUTS,
    PROVINCE_INPUTS,
    join_customer_orders,
    localities,
    orders,
    provinces,
    shipments,
    join_shipments,
)
from waybook.sources.tables import Source, open_tables


def shipment_destinations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order id, locality id and address of every shipment."""
    shipments = open_tables(spark, source, *DESTINATION_INPUTS).shipments
    return shipments.select("order_id", "locality_id", "address")


def customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return all customer names, including duplicates."""
    return open_tables(spark, source, *CUSTOMER_INPUTS).customers.select(
        "given_names", "surnames"
    )


def locality_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each locality's id and name, with the name aliased to `locality` as in the listing."""
    localities = open_tables(
        spark, source, "localities.id", "localities.name"
    ).localities
    return localities.select("id", F.col("name").alias("locality"))


def high_order_costs(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Return the id and cost of each order above the threshold, without customer columns."""
    orders = open_tables(
        spark, source, "sales_orders.id", "sales_orders.cost"
    ).sales_orders
    return orders.filter(is_high_cost(threshold)).select("id", "cost")


def high_cost_orders(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Return orders whose cost exceeds the threshold, including unshipped orders."""
    return orders(open_tables(spark, source, *ORDER_INPUTS)).filter(
        is_high_cost(threshold)
    )


def customer_order_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return (customer_id, order_id) pairs for orders with a matching customer."""
    required_columns = ("customers.id", "sales_orders.id", "sales_orders.customer_id")
    tables = open_tables(spark, source, *required_columns)
    customers = tables.customers.alias("customer").select(
        "id", F.col("id").alias("customer_id")
    )
    sales_orders = tables.sales_orders.alias("sale").select("id", "customer_id")
    return salted_join(
        sales_orders, customers, "customer_id", right_like=customers
    ).select(
        F.col("customer.id").alias("customer_id"), F.col("sale.id").alias("order_id")
    )


def join_customers_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to their customers, including unshipped orders."""
    tables = open_tables(spark, source, *CUSTOMER_INPUTS, *ORDER_INPUTS)
    joined = join_customer_orders(tables)
    return joined.select("customer_id", "given_names", "surnames", "order_id", "cost")


def join_orders_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to their shipments, including orders with no matching customer."""
    tables = open_tables(
        spark, source, *ORDER_INPUTS, "shipments.order_id", "shipments.address"
    )
    joined = join_shipments(orders(tables), tables)
    return joined.select("order_id", "cost", "address")


def join_shipments_localities(spark: SparkSession, source: Source) -> DataFrame:
    """Join shipments to their locality names, including shipments with no matching order."""
    tables = open_tables(spark, source, *DESTINATION_INPUTS, *LOCALITY_INPUTS)
    joined = salted_join(shipments(tables), localities(tables), "locality_id")
    return joined.select("order_id", "address", "locality")


def join_localities_provinces(spark: SparkSession, source: Source) -> DataFrame:
    """Join localities to their provinces, including localities with no shipments."""
    tables = open_tables(spark, source, *LOCALITY_INPUTS, *PROVINCE_INPUTS)
    joined = localities(tables).join(provinces(tables), "province_id")
    return joined.select("locality_id", "locality", "province_id", "province")
