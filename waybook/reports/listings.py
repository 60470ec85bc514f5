"""Variants of the listing that keep one row per listed shipment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.text import fold_case_and_accents
from waybook.operators.frames import union_by_name
from waybook.operators.joins import (
    prevent_broadcast_if_small,
    broadcast_if_small,
    salted_join,
)
from waybook.operators.ordering import add_global_row_number, running_max
from waybook.plans.changes import CHANGE_INPUTS, DELETE_OP
from waybook.plans.listing import (
    GEO_LISTING_COLUMNS,
    GEO_LISTING_INPUTS,
    LISTING_COLUMNS,
    LISTING_INPUTS,
    join_customer_orders,
    listing,
    localities,
    orders,
    provinces,
)
from waybook.sources.tables import Source, open_tables


def shipment_listing_geo_complete(spark: SparkSession, source: Source) -> DataFrame:
    """Left join locality and province to the listing, keeping rows with unmatched geography.

    `geo_status` is "no_locality", "no_province", or "ok" for the rows of the altered view.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    locality_lookup = localities(tables).withColumn("has_locality", F.lit(True))
    province_lookup = provinces(tables).withColumn("has_province", F.lit(True))
    status = (
        F.when(F.col("has_province"), "ok")
        .when(F.col("has_locality"), "no_province")
        .otherwise("no_locality")
    )
    return (
        listing(tables)
        .join(broadcast_if_small(locality_lookup), "locality_id", "left")
        .join(broadcast_if_small(province_lookup), "province_id", "left")
        .select(*GEO_LISTING_COLUMNS, status.alias("geo_status"))
    )


def listing_name_search(
    spark: SparkSession, source: Source, term: str = "unez"
) -> DataFrame:
    """Search shipments by surname substring, ignoring case and accents."""
    tables = open_tables(spark, source, *LISTING_INPUTS)
    matches = tables.customers.filter(
        fold_case_and_accents(F.col("surnames")).contains(
            fold_case_and_accents(F.lit(term))
        )
    )
    filtered_listing = listing(tables.using(customers=matches))
    return filtered_listing.select("customer_id", "order_id", *LISTING_COLUMNS)


def high_cost_listing_pages(
    spark: SparkSession,
    source: Source,
    threshold: Amount = HIGH_COST,
    page_size: int = 50,
) -> DataFrame:
    """Add line and page numbers to the full high-cost report, ordered by descending cost."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    tables = open_tables(spark, source, *LISTING_INPUTS)
    report = listing(tables).filter(is_high_cost(threshold)).select(*LISTING_COLUMNS)
    sort_keys = [
        F.desc("cost"),
        *map(F.asc_nulls_last, ("surnames", "given_names", "address")),
    ]
    return add_global_row_number(report, sort_keys).selectExpr(
        "position AS line_no",
        f"(position - 1) DIV {page_size:d} + 1 AS page_no",
        *LISTING_COLUMNS,
    )


def listing_cost_at_dispatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listed shipment with its order's cost as of the dispatch time.

    The as-of join unions each order's changes and shipments into one timeline and takes a running
    maximum of the changes. This avoids joining every shipment to every change of its order.
    """
    timestamp_columns = ("shipments.shipped_at", "order_changes.changed_at")
    tables = open_tables(
        spark, source, *LISTING_INPUTS, *CHANGE_INPUTS, *timestamp_columns
    )
    changes = tables.order_changes.selectExpr(
        "order_id",
        "changed_at AS at",
        "false AS is_shipment",
        "struct(change_id, op, cost) AS change",
    )
    shipments = tables.shipments.selectExpr(
        "order_id", "shipped_at AS at", "true AS is_shipment", "address"
    )
    timeline = union_by_name([changes, shipments]).filter("order_id IS NOT NULL")
    # Shipments with a null timestamp sort first. On equal timestamps, changes precede shipments.
    sort_keys = [F.asc_nulls_first("at"), F.asc("is_shipment")]
    dispatched = running_max(timeline, ["order_id"], sort_keys, "change").filter(
        "is_shipment"
    )

    dispatched = prevent_broadcast_if_small(
        dispatched, tables.shipments, tables.sales_orders
    )
    join_kwargs = {"left_like": shipments, "right_like": orders(tables)}
    joined = salted_join(
        dispatched, join_customer_orders(tables), "order_id", **join_kwargs
    )
    is_cancelled = F.col("change.op").eqNullSafe(DELETE_OP)
    as_of_cost = F.when(F.isnull("change"), F.col("cost")).when(
        ~is_cancelled, F.col("change.cost")
    )
    return joined.select(
        "order_id",
        "address",
        F.col("at").alias("shipped_at"),
        F.col("cost").alias("entered_cost"),
        "change.change_id",
        as_of_cost.alias("cost_at_dispatch"),
        is_cancelled.alias("cancelled"),
    )
