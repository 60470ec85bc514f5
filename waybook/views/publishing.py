"""Publish the shipment view and query it by name.

If `view_name` is set, the view persists in `store`: the session (default), "catalog", or a
folder. Otherwise the view is dropped once the result's query plan has been built.
"""

from pyspark.sql import DataFrame, SparkSession

from waybook.functions.money import HIGH_COST, Amount
from waybook.plans.listing import LISTING_INPUTS
from waybook.sources.tables import Source
from waybook.views.shipment_view import GEO_LISTING_VIEW, LISTING, ShipmentView
from waybook.views.stores import CATALOG, StoreLocation


def shipment_listing(
    spark: SparkSession,
    source: Source,
    view_name: str | None = None,
    store: StoreLocation = None,
) -> DataFrame:
    """Create and read a view of shipments with customer name, order cost and address.

    The full order cost is repeated for each shipment in the order. Rows are not deduplicated.
    """
    with ShipmentView(spark, source, view_name, store, LISTING_INPUTS) as view:
        view.create(LISTING)
        return view.read()


def high_cost_shipments(
    spark: SparkSession,
    source: Source,
    threshold: Amount = HIGH_COST,
    view_name: str | None = None,
    store: StoreLocation = None,
) -> DataFrame:
    """Create the view and return shipments whose order cost exceeds the threshold.

    The view itself stays unfiltered so that other consumers can apply their own thresholds.
    """
    with ShipmentView(spark, source, view_name, store, LISTING_INPUTS) as view:
        view.create(LISTING)
        return view.high_cost(threshold)


def shipment_listing_geo(
    spark: SparkSession,
    source: Source,
    view_name: str | None = None,
    store: StoreLocation = None,
) -> DataFrame:
    """Create the view, then alter it to add each shipment's locality and province.

    The altered view excludes shipments without a matching locality and province;
    `unlisted_shipments` lists them and `shipment_listing_geo_complete` keeps them.
    """
    with ShipmentView(spark, source, view_name, store) as view:
        view.create(LISTING)
        view.alter(GEO_LISTING_VIEW)
        return view.read()


def high_cost_shipments_geo(
    spark: SparkSession,
    source: Source,
    threshold: Amount = HIGH_COST,
    view_name: str | None = None,
    store: StoreLocation = None,
) -> DataFrame:
    """Create the view, alter it to add locality and province, and return high-cost shipments."""
    with ShipmentView(spark, source, view_name, store) as view:
        view.create(LISTING)
        view.alter(GEO_LISTING_VIEW)
        return view.high_cost(threshold)


def catalog_listing(
    spark: SparkSession, source: Source, view_name: str | None = None
) -> DataFrame:
    """Create the listing as a permanent view in the Spark catalog, queryable from SQL."""
    return shipment_listing(spark, source, view_name, CATALOG)


def catalog_listing_geo(
    spark: SparkSession, source: Source, view_name: str | None = None
) -> DataFrame:
    """Create the listing as a permanent catalog view and alter it to add locality and province."""
    return shipment_listing_geo(spark, source, view_name, CATALOG)


def query_listing(
    spark: SparkSession, source: Source, statement: str = "SELECT * FROM {view}"
) -> DataFrame:
    """Run a SQL query on the listing, replacing the `{view}` placeholder with the view name."""
    with ShipmentView(spark, source, needed=LISTING_INPUTS) as view:
        view.create(LISTING)
        return spark.sql(statement.replace("{view}", view.name))


def address_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Select surnames and addresses from the view; Spark prunes the unused columns."""
    return shipment_listing(spark, source).select("surnames", "address")
