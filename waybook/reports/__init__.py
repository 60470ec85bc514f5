"""Reports on shipments, orders and costs. Each returns a DataFrame and writes no tables."""

from waybook.reports.backlog import daily_order_backlog
from waybook.reports.costs import (
    cost_threshold_sweep,
    customer_shipping_summary,
    locality_cost_outliers,
    order_cost_allocation,
)
from waybook.reports.directories import (
    customer_names,
    customer_order_keys,
    high_cost_orders,
    high_order_costs,
    join_customers_orders,
    join_localities_provinces,
    join_orders_shipments,
    join_shipments_localities,
    locality_names,
    shipment_destinations,
)
from waybook.reports.geography import (
    geography_rollup,
    orders_split_across_provinces,
    province_dispatch_times,
    province_monthly_trend,
    top_orders_per_province,
)
from waybook.reports.listings import (
    high_cost_listing_pages,
    listing_cost_at_dispatch,
    listing_name_search,
    shipment_listing_geo_complete,
)

__all__ = [
    "cost_threshold_sweep",
    "customer_names",
    "customer_order_keys",
    "customer_shipping_summary",
    "daily_order_backlog",
    "geography_rollup",
    "high_cost_listing_pages",
    "high_cost_orders",
    "high_order_costs",
    "join_customers_orders",
    "join_localities_provinces",
    "join_orders_shipments",
    "join_shipments_localities",
    "listing_cost_at_dispatch",
    "listing_name_search",
    "locality_cost_outliers",
    "locality_names",
    "order_cost_allocation",
    "orders_split_across_provinces",
    "province_dispatch_times",
    "province_monthly_trend",
    "shipment_destinations",
    "shipment_listing_geo_complete",
    "top_orders_per_province",
]
