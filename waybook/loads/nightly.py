"""End-to-end nightly pipeline, from the raw depot extract to the high-cost report."""

from pyspark.sql import DataFrame, SparkSession

from waybook.functions.money import HIGH_COST, Amount
from waybook.loads.extract import EXTRACT_INPUTS, LINE_KEY, parse_lines
from waybook.operators.joins import find_join_hot_keys
from waybook.plans.changes import CHANGE_INPUTS, apply_order_changes
from waybook.plans.listing import (
    GEO_LISTING_INPUTS,
    SHIPMENT_KEY,
    SHIPMENT_INPUTS,
    find_listing_hot_keys,
)
from waybook.quality.gaps import unlisted_shipments
from waybook.sources.scratch import OutputPath, checkpoint, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import OverlaySource, Source, as_source, open_tables
from waybook.views.shipment_view import GEO_LISTING_VIEW, ShipmentView
from waybook.views.stores import StoreLocation

NIGHTLY_INPUTS = (
    *GEO_LISTING_INPUTS,
    *SHIPMENT_INPUTS,
    "sales_orders.ordered_at",
    *CHANGE_INPUTS,
    *EXTRACT_INPUTS,
)


def nightly_listing_publication(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    view_name: str = "shipment_listing",
    store: StoreLocation = None,
    threshold: Amount = HIGH_COST,
) -> DataFrame:
    """Ingest depot lines and order changes, publish the geographic view, and report high costs.

    Writes the tables `shipments` (combined and deduplicated), `sales_orders`, `rejected_lines`,
    `unlisted_shipments` and `high_cost_report` to the `nightly` directory in `output`. The view is
    stored in its `views` subdirectory unless `store` is given. Returns the view's rows.

    The view switches atomically to the new shipments and orders once both are written. A run
    interrupted before then leaves the previous view intact, and any run is safe to repeat.
    """
    tables = open_tables(spark, source, *NIGHTLY_INPUTS)
    # Fail before writing anything if a persistent view cannot reference the source.
    as_source(source).lasting_name(spark, "customers")
    output_dir = resolve_output_path(spark, output, "nightly")

    def overwrite_table(name: str, df: DataFrame) -> str:
        table = StoredTable(spark, f"{output_dir}/{name}")
        table.replace(df)
        return table.folders()[0]

    parsed_df = checkpoint(parse_lines(tables.shipment_extract))
    overwrite_table(
        "rejected_lines",
        parsed_df.filter("status <> 'ok'").select(*LINE_KEY, "status", "raw_line"),
    )
    valid_df = parsed_df.filter("status = 'ok'").select(*SHIPMENT_KEY)
    shipments_df = tables.shipments.select(*SHIPMENT_KEY).union(valid_df).distinct()
    orders_df = tables.sales_orders.select("id", "customer_id", "cost", "ordered_at")
    hot_order_ids = find_join_hot_keys("id", orders_df, count_nulls=True)
    updated_orders_df = apply_order_changes(
        orders_df, tables.order_changes, hot_order_ids
    )
    paths = {
        "shipments": overwrite_table("shipments", shipments_df),
        "sales_orders": overwrite_table("sales_orders", updated_orders_df),
    }

    # The view and the quarantine join the same tables, so detect hot keys once for both.
    # Applying changes never duplicates an order id, so skip that check if none was hot before.
    written_tables = {
        name: StoredTable(spark, f"{output_dir}/{name}").read() for name in paths
    }
    hot_keys = find_listing_hot_keys(
        tables.using(**written_tables),
        count_nulls=True,
        check_order_ids=bool(hot_order_ids.left),
    )

    updated_source = OverlaySource(as_source(source), paths)
    view = ShipmentView(
        spark, updated_source, view_name, store or f"{output_dir}/views", hot=hot_keys
    )
    publish = view.alter if view.exists() else view.create
    publish(GEO_LISTING_VIEW)
    unlisted_shipments(spark, updated_source, output_dir, hot=hot_keys)
    overwrite_table("high_cost_report", view.high_cost(threshold))
    return view.read()
