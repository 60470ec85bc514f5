"""Structured Streaming jobs that keep output tables up to date across restarts."""

from waybook.streaming.orders import (
    stream_high_cost_listing_upsert,
    stream_orders_shipments_join,
    stream_overdue_high_cost_orders,
)
from waybook.streaming.shipments import (
    stream_high_cost_alerts,
    stream_province_daily_counts,
    stream_shipment_listing_geo,
)

__all__ = [
    "stream_high_cost_alerts",
    "stream_high_cost_listing_upsert",
    "stream_orders_shipments_join",
    "stream_overdue_high_cost_orders",
    "stream_province_daily_counts",
    "stream_shipment_listing_geo",
]
