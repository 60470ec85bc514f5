"""Report which rows the view's inner joins drop, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.operators.joins import salted_join, splittable_join
from waybook.plans.listing import (
    CUSTOMER_INPUTS,
    GEO_LISTING_INPUTS,
    LISTING_COLUMNS,
    ORDER_INPUTS,
    SHIPMENT_KEY,
    SHIPMENT_INPUTS,
    ListingHotKeys,
    customers,
    listing,
    orders,
    shipments,
)
from waybook.plans.weights import compute_locality_weights
from waybook.sources.scratch import OutputPath, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables


def unlisted_shipments(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    *,
    hot: ListingHotKeys | None = None
) -> DataFrame:
    """Quarantine each shipment missing from the altered view, recording its first unmatched join.

    Overwrites the `unlisted_shipments` table in `output`.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS, *SHIPMENT_INPUTS)
    # The caller may pass precomputed `hot` keys, detected with nulls counted.
    hot_customers, hot_orders = (
        (keys.for_lookup() for keys in hot) if hot else (None, None)
    )
    customer_keys = _flag_distinct_keys(customers(tables), "customer_id")
    order_matches = (
        salted_join(
            orders(tables), customer_keys, "customer_id", "left", hot=hot_customers
        )
        .groupBy("order_id")
        .agg(F.count("present").alias("known_customers"))
    )
    reason = (
        F.when(F.isnull("known_customers"), "no_order")
        .when(F.col("known_customers") == 0, "no_customer")
        .when(F.isnull("places"), "no_locality")
        .when(F.col("places") == 0, "no_province")
    )
    joined = salted_join(
        shipments(tables), order_matches, "order_id", "left", hot=hot_orders
    )
    joined = splittable_join(
        joined, compute_locality_weights(tables), "locality_id", "left"
    )
    unlisted = joined.select(*SHIPMENT_KEY, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )

    quarantine = StoredTable(
        spark, resolve_output_path(spark, output, "unlisted_shipments")
    )
    quarantine.replace(unlisted)
    return quarantine.read()


def view_alter_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Preview which rows altering the view would drop or duplicate, without altering it.

    A shipment's rows fan out by the number of locality/province matches for its locality id, so
    one pass over the listing gives both the before and after counts.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    return (
        splittable_join(
            listing(tables), compute_locality_weights(tables), "locality_id", "left"
        )
        .groupBy(*LISTING_COLUMNS)
        .agg(
            F.count("*").alias("rows_before"),
            F.zeroifnull(F.sum("places")).alias("rows_after"),
        )
        .filter("rows_before <> rows_after")
    )


def unshipped_orders(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Return order rows with no matching shipment, flagging the high-cost ones."""
    required_cols = (*ORDER_INPUTS, "sales_orders.ordered_at", "shipments.order_id")
    tables = open_tables(spark, source, *required_cols)
    orders_df = tables.sales_orders.selectExpr(
        "id AS order_id", "customer_id", "cost", "ordered_at"
    )
    unshipped = salted_join(
        orders_df, _flag_distinct_keys(tables.shipments, "order_id"), "order_id", "anti"
    )
    return unshipped.withColumn("high_cost", is_high_cost(threshold).eqNullSafe(True))


def customers_outside_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer rows missing from the listing, with reason "no_orders" or "nothing_shipped"."""
    tables = open_tables(
        spark, source, *CUSTOMER_INPUTS, *ORDER_INPUTS, "shipments.order_id"
    )
    order_counts = (
        salted_join(
            orders(tables),
            _flag_distinct_keys(tables.shipments, "order_id"),
            "order_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.count("present").alias("shipped"))
    )
    return (
        splittable_join(customers(tables), order_counts, "customer_id", "left")
        .filter("zeroifnull(shipped) = 0")
        .selectExpr(
            "customer_id",
            "given_names",
            "surnames",
            "zeroifnull(orders) AS order_rows",
            "IF(orders IS NULL, 'no_orders', 'nothing_shipped') AS reason",
        )
    )


def _flag_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return distinct `key` values with a `present` flag for detecting matches in a left join."""
    return df.select(key).distinct().withColumn("present", F.lit(True))
