"""Apply the order change log (CDC) to the orders and the listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybook.operators.joins import narrowed_for_join, salted_join
from waybook.operators.salting import HotKeys
from waybook.plans.listing import LISTING_COLUMNS, customers, join_shipments
from waybook.sources.tables import Tables

DELETE_OP = "D"

CHANGE_INPUTS = tuple(
    f"order_changes.{column}"
    for column in ("change_id", "order_id", "op", "customer_id", "cost", "ordered_at")
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order by `change_id`, which becomes the order's `revision`.

    Each change is a full row image, so earlier ones can be ignored. Uses an aggregate instead of a
    window so that frequently updated orders are partially aggregated before the shuffle.
    """
    change = F.expr("struct(change_id AS revision, op, customer_id, cost, ordered_at)")
    return (
        changes.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.max(change).alias("change"))
        .select("order_id", "change.*")
    )


def get_active_orders(latest_changes: DataFrame) -> DataFrame:
    """Return the state and revision of each non-deleted order in `latest_changes`."""
    return latest_changes.filter(F.col("op") != DELETE_OP).drop("op")


def apply_order_changes(
    orders: DataFrame, changes: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Apply upserts and deletes to `orders`, leaving one row per changed id, or none if deleted.

    Pass the `hot` order ids, including null, to skip hot key detection.
    """
    latest_changes = get_latest_changes(changes).withColumnRenamed("order_id", "id")
    unchanged = salted_join(orders, latest_changes.select("id"), "id", "anti", hot=hot)
    return unchanged.unionByName(
        get_active_orders(latest_changes).select(orders.columns)
    )


def build_revised_listing(tables: Tables, revised_orders: DataFrame) -> DataFrame:
    """Build the listing rows for `revised_orders` only, including order_id and revision.

    For a small set of orders, only the relevant part of each large table is read.
    """
    pruned_customers = narrowed_for_join(
        customers(tables), revised_orders.select("customer_id")
    )
    customer_orders = salted_join(revised_orders, pruned_customers, "customer_id")
    pruned_shipments = narrowed_for_join(
        tables.shipments, revised_orders.select("order_id")
    )
    joined = join_shipments(
        customer_orders, tables.using(shipments=pruned_shipments), grouped=True
    )
    return joined.select("order_id", *LISTING_COLUMNS, "revision")
