"""Generate the listing as SQL, for views that are resolved at query time.

The query uses the same joins as `listing` and salts the keys that are hot at generation time. Keys
that become hot later still give correct results, and are salted when the view is next altered.
"""

from waybook.operators.salting import (
    ROW_ORIGIN_COLUMN,
    HotKeys,
    build_file_origin_sql,
    build_salt_sql,
)
from waybook.plans.listing import ListingHotKeys, find_listing_hot_keys, shipments
from waybook.sources.tables import Tables


def build_listing_sql(
    tables: Tables, table_names: dict[str, str], hot: ListingHotKeys | None = None
) -> str:
    """Build a subquery with the listing columns, plus `locality_id` if the shipments have it.

    `table_names` maps each table to its SQL identifier. `hot` keys are detected if not provided.
    """
    spark = tables.shipments.sparkSession
    hot = hot or find_listing_hot_keys(tables)

    def build_scan_sql(table: str, columns: str) -> str:
        df = spark.sql(f"SELECT * FROM {table_names[table]}")
        # Without file metadata, fall back to a row hash, which cannot distinguish duplicate rows.
        origin_sql = build_file_origin_sql(df) or "xxhash64(*)"
        return f"(SELECT {columns}, {origin_sql} AS {ROW_ORIGIN_COLUMN} FROM {table_names[table]})"

    has_locality = "locality_id" in shipments(tables).columns
    destination_cols = "address, locality_id" if has_locality else "address"
    customer_orders_sql = _build_join_sql(
        build_scan_sql("sales_orders", "id AS order_id, customer_id, cost"),
        build_scan_sql("customers", "id AS customer_id, given_names, surnames"),
        "customer_id",
        hot.customer_id.for_inner_join(),
        f"order_id, given_names, surnames, cost, child.{ROW_ORIGIN_COLUMN}",
    )
    return _build_join_sql(
        build_scan_sql("shipments", f"order_id, {destination_cols}"),
        customer_orders_sql,
        "order_id",
        hot.order_id.for_inner_join(),
        f"given_names, surnames, cost, {destination_cols}",
    )


def _build_join_sql(
    child: str, parent: str, key: str, hot: HotKeys, columns: str
) -> str:
    join_keys = key
    if hot.left or hot.right:
        child = f"(SELECT *, {build_salt_sql([key], hot.left, hot.right, ROW_ORIGIN_COLUMN)} AS salt FROM {child})"
        parent = f"(SELECT *, {build_salt_sql([key], hot.right, hot.left, ROW_ORIGIN_COLUMN)} AS salt FROM {parent})"
        join_keys = f"{key}, salt"
    return f"(SELECT {columns}\nFROM {child} AS child\nJOIN {parent} AS parent USING ({join_keys}))"
