"""Check jobs on synthetic tables against hand-computed results, independent of the reference SQL."""

from datetime import date

import pytest

from tests.support import to_multiset, append_tables
from waybook import estimates, quality, reports

CUSTOMERS = [
    (1, "Ana", "Ruiz"),
    (2, " ANA ", "Ruis"),
    (3, "Bea", "Sosa"),
    (3, "Bea", "Sosa"),
    (4, "Ana", "Ruiz"),
    (5, "Ciro", "Paz"),
    (None, "Ana", "Ruiz"),
]
ORDERS = [
    (10, 1, "30000", "2024-01-01 00:00:00"),
    (11, 2, "30000", "2024-01-02 00:00:00"),
    (12, 3, "20000", "2024-01-03 00:00:00"),
    (13, 4, None, None),
    (14, 9, "50000", "2024-01-02 00:00:00"),
    (15, None, "-5", "2024-01-05 23:59:59"),
]
SHIPMENTS = [
    (10, 100, "Sol 1", "2024-01-02 00:00:00"),
    (10, 100, "Sol 1", "2024-03-31 23:59:59"),
    (11, 100, "sol  1 ", "2024-01-01 00:00:00"),
    (11, 100, "Mar 2", "2024-01-09 00:00:00"),
    (12, 100, "Mar 2", "2024-01-04 00:00:01"),
    (13, 200, "Sol 1", "2024-02-01 00:00:00"),
    (99, None, "SOL 1", None),
    (None, 999, "Luna 3", None),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write tables that yield seven listing rows: two each for orders 10-12, one for order 13."""
    return append_tables(
        tmp_path_factory.mktemp("shop"),
        customers=CUSTOMERS,
        sales_orders=ORDERS,
        shipments=SHIPMENTS,
        localities=[(100, "Centro", 1), (200, "Puerto", 2), (300, "Monte", 7)],
        provinces=[(1, "Norte"), (2, "Sur"), (None, "Este")],
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(to_multiset(df).elements())


def test_top_orders_per_province_ranks_ties_equally_with_gaps(spark, shop):
    tied_rows = [(1, 10, 30000, 2, 1), (1, 11, 30000, 2, 1)]
    assert collect_sorted_rows(reports.top_orders_per_province(spark, shop)) == [
        *tied_rows,
        (1, 12, 20000, 2, 3),
    ]
    assert (
        collect_sorted_rows(reports.top_orders_per_province(spark, shop, top=1))
        == tied_rows
    )


def test_province_monthly_trend_includes_empty_months(spark, shop):
    assert collect_sorted_rows(reports.province_monthly_trend(spark, shop)) == [
        (1, date(2024, 1, 1), 5, 3, None, 5),
        (1, date(2024, 2, 1), 0, 0, -5, 5),
        (1, date(2024, 3, 1), 1, 1, 1, 6),
        (2, date(2024, 2, 1), 1, 0, None, 1),
    ]


def test_cost_threshold_sweep_uses_exclusive_thresholds(spark, shop):
    assert collect_sorted_rows(reports.cost_threshold_sweep(spark, shop)) == [
        *((threshold, 6, 3, 3, 6 / 7) for threshold in range(0, 20000, 1000)),
        *((threshold, 4, 2, 2, 4 / 7) for threshold in range(20000, 30000, 1000)),
        *((threshold, 0, 0, 0, 0.0) for threshold in range(30000, 100001, 1000)),
    ]


def test_join_integrity_audit_checks_each_foreign_key_independently(spark, shop):
    assert collect_sorted_rows(quality.join_integrity_audit(spark, shop)) == [
        ("localities.province_id", 3, 0, 1, 2, 0, 2, 1),
        ("sales_orders.customer_id", 6, 1, 1, 3, 1, 5, 2),
        ("shipments.locality_id", 8, 1, 1, 6, 0, 6, 1),
        ("shipments.order_id", 8, 1, 1, 6, 0, 6, 2),
    ]


def test_missing_locality_repair_imputes_most_frequent_locality(spark, shop):
    assert to_multiset(quality.missing_locality_repair(spark, shop)) == {
        (99, None, "SOL 1", 100, 3, 4): 1,
        (None, 999, "Luna 3", None, 0, 0): 1,
    }


def test_wrong_locality_suspects_applies_majority_threshold(spark, shop):
    assert collect_sorted_rows(quality.wrong_locality_suspects(spark, shop)) == [
        (13, 200, "Sol 1", 100, 3, 4)
    ]
    assert quality.wrong_locality_suspects(spark, shop, percent=76).isEmpty()


def test_approx_dominant_keys_counts_listing_rows(spark, shop):
    assert collect_sorted_rows(
        estimates.approx_dominant_keys(spark, shop, percent=25)
    ) == [
        *(("customer_id", customer_id, 2, 7) for customer_id in (1, 2, 3)),
        ("locality_id", 100, 6, 7),
        *(("order_id", order_id, 2, 7) for order_id in (10, 11, 12)),
    ]


def test_duplicate_customer_pairs_requires_similar_name_and_shared_destination(
    spark, shop
):
    assert collect_sorted_rows(quality.duplicate_customer_pairs(spark, shop)) == [
        (1, 2, 1, 1)
    ]


def test_shared_address_groups_links_customers_transitively(spark, shop):
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert collect_sorted_rows(quality.shared_address_groups(spark, shop)) == expected


def test_province_dispatch_times_uses_inclusive_upper_bounds(spark, shop):
    expected = [(1, 6, 0, 1, 1, 3, 1), (2, 1, 1, 0, 0, 0, 0)]
    assert collect_sorted_rows(reports.province_dispatch_times(spark, shop)) == expected


def test_daily_order_backlog_never_closes_orders_before_they_open(spark, shop):
    assert collect_sorted_rows(reports.daily_order_backlog(spark, shop)) == [
        (date(2024, 1, 1), 1, 0, 1, 1, 30000),
        (date(2024, 1, 2), 2, 2, 1, 1, 50000),
        (date(2024, 1, 3), 1, 0, 2, 1, 70000),
        (date(2024, 1, 4), 0, 1, 1, 1, 50000),
        (date(2024, 1, 5), 1, 0, 2, 1, 49995),
    ]
