"""Customer entity resolution based on shared shipping destinations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.text import match_key
from waybook.operators.components import connected_components
from waybook.operators.joins import salted_join, splittable_join
from waybook.operators.similarity import find_similar_pairs
from waybook.plans.listing import LISTING_INPUTS, customers, join_shipments
from waybook.plans.weights import get_listed_orders
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Source, Tables, open_tables

DESTINATION_KEY = ["locality_id", "address_key"]


def duplicate_customer_pairs(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Find likely duplicate customers by fuzzy matching full names at the same destination."""
    tables = open_tables(spark, source, *LISTING_INPUTS, "shipments.locality_id")
    full_name = F.concat(match_key("given_names"), F.lit(" "), match_key("surnames"))
    names = (
        customers(tables)
        .select("customer_id", full_name.alias("text"))
        .dropna()
        .distinct()
    )
    destinations = get_customer_destinations(tables)
    with_names = checkpoint(
        salted_join(destinations, names, "customer_id", left_like=tables.sales_orders)
    )
    return (
        find_similar_pairs(
            with_names.withColumnRenamed("customer_id", "id"),
            DESTINATION_KEY,
            max_distance,
        )
        .groupBy(F.col("id_a").alias("customer_a"), F.col("id_b").alias("customer_b"))
        .agg(
            F.min("distance").alias("name_distance"),
            F.count("*").alias("shared_destinations"),
        )
    )


def shared_address_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers who share a destination, directly or transitively.

    Each customer is linked only to the minimum id at a destination, which gives the same connected
    components as linking all pairs. `group_id` is the minimum customer id in the group.
    """
    tables = open_tables(spark, source, *LISTING_INPUTS, "shipments.locality_id")
    destinations = checkpoint(get_customer_destinations(tables))
    shared_destinations = (
        destinations.groupBy(*DESTINATION_KEY)
        .agg(F.min("customer_id").alias("smallest"), F.count("*").alias("customers"))
        .filter("customers > 1")
    )
    edges = salted_join(destinations, shared_destinations, DESTINATION_KEY).select(
        "customer_id", "smallest"
    )
    members = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("customer_id", F.col("group_id"))
    grouped = splittable_join(members, group_sizes, "group_id").unionByName(roots)
    customer_ids = customers(tables).select("customer_id").dropna().distinct()
    return customer_ids.join(grouped, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def get_customer_destinations(tables: Tables) -> DataFrame:
    """Return the listing's distinct, non-null (customer_id, locality_id, address_key) rows."""
    order_customers = (
        get_listed_orders(tables).select("order_id", "customer_id").distinct()
    )
    address_key = match_key("address").alias("address_key")
    valid_shipments = tables.shipments.filter(
        "locality_id IS NOT NULL AND trim(address) <> ''"
    )
    customer_shipments = join_shipments(
        order_customers, tables.using(shipments=valid_shipments), grouped=True
    )
    return customer_shipments.select(
        "customer_id", "locality_id", address_key
    ).distinct()
