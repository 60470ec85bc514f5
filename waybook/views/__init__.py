"""Publish the shipment listing as a view: create, query, alter and drop."""

from waybook.views.bucketed import listing_from_buckets
from waybook.views.drills import (
    view_follows_base_tables,
    view_plain_sql_readers,
    view_table_dependencies,
)
from waybook.views.lifecycle import (
    shipment_view_script,
    view_drop,
    view_lifecycle_errors,
    view_survives_restart,
)
from waybook.views.publishing import (
    address_labels,
    catalog_listing,
    catalog_listing_geo,
    high_cost_shipments,
    high_cost_shipments_geo,
    query_listing,
    shipment_listing,
    shipment_listing_geo,
)

__all__ = [
    "address_labels",
    "catalog_listing",
    "catalog_listing_geo",
    "high_cost_shipments",
    "high_cost_shipments_geo",
    "listing_from_buckets",
    "query_listing",
    "shipment_listing",
    "shipment_listing_geo",
    "shipment_view_script",
    "view_drop",
    "view_follows_base_tables",
    "view_lifecycle_errors",
    "view_plain_sql_readers",
    "view_survives_restart",
    "view_table_dependencies",
]
