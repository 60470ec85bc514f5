"""The shipment listing with all its join keys, before any job-specific projection.

    customers 1--< sales_orders 1--< shipments >--1 localities >--1 provinces

All joins are inner equi-joins. Keys are not assumed to be unique or present: null and unmatched
keys drop rows, and duplicate keys cause fan-out.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.operators.frames import run_concurrently
from waybook.operators.joins import (
    KEY_CELLS,
    prevent_broadcast_if_small,
    broadcast_if_small,
    approx_bin_counts,
    find_join_hot_keys,
    is_small,
    narrowed_for_join,
    salted_join,
)
from waybook.operators.salting import ROW_ORIGIN_COLUMN, HotKeys, with_row_origin
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Tables

LISTING_COLUMNS = ("given_names", "surnames", "cost", "address")
GEO_LISTING_COLUMNS = (*LISTING_COLUMNS, "locality", "province")

CUSTOMER_INPUTS = ("customers.id", "customers.given_names", "customers.surnames")
ORDER_INPUTS = ("sales_orders.id", "sales_orders.customer_id", "sales_orders.cost")
DESTINATION_INPUTS = (
    "shipments.order_id",
    "shipments.locality_id",
    "shipments.address",
)
LOCALITY_INPUTS = ("localities.id", "localities.name", "localities.province_id")
PROVINCE_INPUTS = ("provinces.id", "provinces.name")
LISTING_INPUTS = (
    *CUSTOMER_INPUTS,
    *ORDER_INPUTS,
    "shipments.order_id",
    "shipments.address",
)
GEOGRAPHY_INPUTS = ("shipments.locality_id", *LOCALITY_INPUTS, *PROVINCE_INPUTS)
GEO_LISTING_INPUTS = (*LISTING_INPUTS, *GEOGRAPHY_INPUTS)

# Natural key: rows that match on these columns are the same shipment.
SHIPMENT_KEY = ("order_id", "locality_id", "address", "shipped_at")
SHIPMENT_INPUTS = tuple(f"shipments.{column}" for column in SHIPMENT_KEY)


class ListingHotKeys(NamedTuple):
    """The hot keys of the listing's two large joins."""

    customer_id: HotKeys
    order_id: HotKeys


def customers(tables: Tables) -> DataFrame:
    return tables.customers.selectExpr("id AS customer_id", "given_names", "surnames")


def orders(tables: Tables, *extra_cols: str) -> DataFrame:
    return tables.sales_orders.selectExpr(
        "id AS order_id", "customer_id", "cost", *extra_cols
    )


def shipments(tables: Tables) -> DataFrame:
    """Select only the known shipment columns to avoid name collisions with other tables."""
    available_cols = {column.lower() for column in tables.shipments.columns}
    known_cols = (*SHIPMENT_KEY, "recorded_at")
    return tables.shipments.selectExpr(
        *(column for column in known_cols if column in available_cols)
    )


def localities(tables: Tables) -> DataFrame:
    return tables.localities.selectExpr(
        "id AS locality_id", "name AS locality", "province_id"
    )


def provinces(tables: Tables) -> DataFrame:
    return tables.provinces.selectExpr("id AS province_id", "name AS province")


def find_listing_hot_keys(
    tables: Tables, count_nulls: bool = False, check_order_ids: bool = True
) -> ListingHotKeys:
    """Detect hot keys for both joins concurrently, for reuse by steps that join the same tables.

    Set `count_nulls` for steps that keep unmatched rows. If the orders are known to have no heavily
    duplicated ids, disable `check_order_ids` to save a scan.
    """
    order_ids = orders(tables) if check_order_ids else None
    hot_keys = run_concurrently(
        tables.shipments.sparkSession,
        lambda: find_join_hot_keys(
            "customer_id", orders(tables), customers(tables), count_nulls
        ),
        lambda: find_join_hot_keys(
            "order_id", shipments(tables), order_ids, count_nulls
        ),
    )
    return ListingHotKeys(*hot_keys)


def join_customer_orders(tables: Tables, hot: HotKeys | None = None) -> DataFrame:
    """Join orders to customers, keeping `ROW_ORIGIN_COLUMN` for downstream salting."""
    orders_df = with_row_origin(orders(tables))
    customers_df = customers(tables)
    return salted_join(
        orders_df, customers_df, "customer_id", right_like=customers_df, hot=hot
    )


def listing(tables: Tables, hot: ListingHotKeys | None = None) -> DataFrame:
    """Return one row per matching customer, order and shipment.

    Shipments, the largest table, are shuffled once. Customers are joined to orders first, unless
    they are small enough to broadcast afterwards, which keeps their names out of the shuffle.
    Pass `hot` to skip hot key detection.
    """
    hot_customers, hot_orders = hot or (None, None)
    if is_small(customers(tables)):
        order_shipments = join_shipments(orders(tables), tables, hot=hot_orders)
        return order_shipments.join(customers(tables), "customer_id")
    customer_orders, hot_orders = run_concurrently(
        tables.shipments.sparkSession,
        lambda: join_customer_orders(tables, hot_customers),
        lambda: hot_orders
        or find_join_hot_keys("order_id", shipments(tables), orders(tables)),
    )
    return join_shipments(customer_orders, tables, hot=hot_orders).drop(
        ROW_ORIGIN_COLUMN
    )


def prune_tables_for_batch(
    tables: Tables,
    batch: DataFrame,
    bin_counts: list[int] | None = None,
    keep_all_customers: bool = False,
) -> Tables:
    """Return `tables` with `batch` as the shipments, pruned to its orders and customers.

    This makes the cost of a small batch proportional to its size rather than to the table sizes.
    `bin_counts` is the `approx_bin_counts` result for its order ids, if already computed.
    """
    batch_orders = narrowed_for_join(
        tables.sales_orders, batch.selectExpr("order_id AS id"), bin_counts
    )
    if keep_all_customers:
        return tables.using(shipments=batch, sales_orders=batch_orders)
    has_few_orders = is_small(batch) or (
        bin_counts is not None and bin_counts[0] <= KEY_CELLS
    )
    if has_few_orders and not is_small(tables.sales_orders):
        batch_orders = checkpoint(batch_orders.select("id", "customer_id", "cost"))
    batch_customers = narrowed_for_join(
        tables.customers, batch_orders.selectExpr("customer_id AS id")
    )
    return tables.using(
        shipments=batch, sales_orders=batch_orders, customers=batch_customers
    )


def prune_tables_for_batches(tables: Tables, batches: list[Column]) -> Iterator[Tables]:
    """Apply `prune_tables_for_batch` to each of the disjoint shipment predicates in `batches`.

    Orders are counted for all batches in one pass. Customer pruning is skipped for a batch with
    more orders than there are customers, since it would read more rows than it could eliminate.
    """
    bin_counts = {}
    if batches and not is_small(tables.sales_orders):
        batch_index = F.coalesce(*(F.when(batch, i) for i, batch in enumerate(batches)))
        bin_counts = dict(
            tables.shipments.groupBy(batch_index)
            .agg(approx_bin_counts("order_id"))
            .collect()
        )
    count_customers = functools.cache(tables.customers.count)
    for i, batch in enumerate(batches):
        order_count = bin_counts[i][0] if i in bin_counts else 0
        keep_all_customers = order_count > KEY_CELLS and order_count > count_customers()
        yield prune_tables_for_batch(
            tables,
            tables.shipments.filter(batch),
            bin_counts.get(i),
            keep_all_customers,
        )


def join_shipments(
    orders_df: DataFrame,
    tables: Tables,
    grouped: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join shipments on order_id to `orders_df`, which must be derived from the orders.

    Unless `orders_df` is `grouped`, ids heavily duplicated in the orders are hot keys in it too.
    Grouped rows are narrow, so their join's parallelism is based on row count.
    """
    shipments_df = prevent_broadcast_if_small(
        shipments(tables), tables.shipments, tables.sales_orders
    )
    right_like = None if grouped else orders(tables)
    sized_by = (tables.shipments, tables.sales_orders) if grouped else ()
    return salted_join(
        shipments_df,
        orders_df,
        "order_id",
        right_like=right_like,
        hot=hot,
        sized_by=sized_by,
    )


def join_geography(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add locality, province_id and province by locality_id, dropping unmatched rows."""
    with_locality = rows.join(broadcast_if_small(localities(tables)), "locality_id")
    return with_locality.join(broadcast_if_small(provinces(tables)), "province_id")


def geo_listing(tables: Tables) -> DataFrame:
    """Return one row per matching customer, order, shipment, locality and province."""
    return join_geography(listing(tables), tables)
