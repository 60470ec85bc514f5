"""Batch jobs that ingest data, keep stored tables up to date, and export data."""

from waybook.loads.exports import (
    high_cost_csv_export,
    listing_export_by_province,
    locality_daily_manifests,
    locality_manifest_pages,
)
from waybook.loads.extract import shipment_extract_load
from waybook.loads.incremental import (
    listing_incremental_load,
    listing_refresh_from_changes,
    order_changes_merge,
)
from waybook.loads.nightly import nightly_listing_publication

__all__ = [
    "high_cost_csv_export",
    "listing_export_by_province",
    "listing_incremental_load",
    "listing_refresh_from_changes",
    "locality_daily_manifests",
    "locality_manifest_pages",
    "nightly_listing_publication",
    "order_changes_merge",
    "shipment_extract_load",
]
