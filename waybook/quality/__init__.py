"""Data quality checks and repairs for missing, duplicated or malformed listing rows."""

from waybook.quality.addresses import address_standardization
from waybook.quality.audits import (
    join_integrity_audit,
    repeated_key_audit,
    source_column_profile,
)
from waybook.quality.gaps import (
    customers_outside_listing,
    unlisted_shipments,
    unshipped_orders,
    view_alter_diff,
)
from waybook.quality.identity import duplicate_customer_pairs, shared_address_groups
from waybook.quality.repairs import (
    missing_locality_repair,
    shipments_deduplicate,
    wrong_locality_suspects,
)

__all__ = [
    "address_standardization",
    "customers_outside_listing",
    "duplicate_customer_pairs",
    "join_integrity_audit",
    "missing_locality_repair",
    "repeated_key_audit",
    "shared_address_groups",
    "shipments_deduplicate",
    "source_column_profile",
    "unlisted_shipments",
    "unshipped_orders",
    "view_alter_diff",
    "wrong_locality_suspects",
]
