"""Sketches and samples of the listing."""

from waybook.estimates.summaries import (
    approx_cost_percentiles,
    approx_customers_by_province,
    approx_dominant_keys,
    high_cost_audit_sample,
)

__all__ = [
    "approx_cost_percentiles",
    "approx_customers_by_province",
    "approx_dominant_keys",
    "high_cost_audit_sample",
]
