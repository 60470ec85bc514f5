"""Jobs on made-up tables in which one key holds a third of the rows."""

import re
import threading
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    append_tables,
    executed_plan,
    max_partition_share,
    planning_as_if_large,
    plans_of_all_steps,
    settings,
)
from waybook import loads, quality, reports, views
from waybook.operators import joins
from waybook.operators.salting import find_hot_keys
from waybook.plans import listing
from waybook.sources.stored import StoredTable

ROWS = 9000
HIGH_COST_VALUE = "25000"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with planning_as_if_large(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "12"}
    ):
        yield


def write_shop_tables(folder, **changed):
    """One customer, order and shipment per number, but for what `changed` makes of a number."""
    plain = {
        "customers": lambda n: (n, "Ana", f"Ruiz {n}"),
        "sales_orders": lambda n: (n, n, HIGH_COST_VALUE),
        "shipments": lambda n: (n, n % 30, f"Sol {n}"),
    }
    tables = {
        name: [changed.get(name, make)(n) or make(n) for n in range(ROWS)]
        for name, make in plain.items()
    }
    places = [(n, "Centro", n if n % 3 else 0) for n in range(30)]
    return append_tables(
        folder, **tables, localities=places, provinces=[(n, "Sur") for n in range(30)]
    )


SKEW_SCENARIOS = {
    "hot customer": {"sales_orders": lambda n: n % 3 == 0 and (n, 7, HIGH_COST_VALUE)},
    "much shipped order": {"shipments": lambda n: n % 3 == 0 and (7, 1, "Sol 7")},
    "much repeated order": {
        "sales_orders": lambda n: n % 3 == 0 and (7, n, HIGH_COST_VALUE)
    },
    "null order ids": {
        "sales_orders": lambda n: n % 5 == 0 and (None, n, HIGH_COST_VALUE)
    },
}


def test_customer_order_keys_split_a_hot_customer(spark, tmp_path):
    source = write_shop_tables(tmp_path, **SKEW_SCENARIOS["hot customer"])
    assert max_partition_share(reports.customer_order_keys(spark, source)) < 0.2


def test_a_large_province_is_exported_by_several_tasks(spark, tmp_path):
    loads.listing_export_by_province(
        spark, write_shop_tables(tmp_path / "in"), tmp_path
    )
    files = tmp_path.glob("listing_by_province/data/*/province_id=0/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 0.2 * ROWS


def test_every_hot_key_is_found_however_many_there_are(spark):
    keys = spark.range(15_000).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
            assert len(find_hot_keys(["key"], keys).left) == 1500


@pytest.mark.parametrize("store", [None, "catalog"])
def test_creating_and_altering_search_both_joins_once_and_at_the_same_time(
    spark, odd, store
):
    both_started = threading.Barrier(2, timeout=60)

    def together(*args, **options):
        both_started.wait()
        return find_hot_keys(*args, **options)

    with mock.patch.object(joins, "find_hot_keys", wraps=together) as search:
        views.shipment_listing_geo(spark, odd, store=store)
    assert sorted(call.args[0] for call in search.call_args_list) == [
        ["customer_id"],
        ["order_id"],
    ]


def test_the_rollup_scans_no_table_again_for_its_second_branch(spark, odd):
    assert not re.search(
        "Scan parquet", executed_plan(reports.geography_rollup(spark, odd))
    )


@pytest.mark.parametrize("kind", SKEW_SCENARIOS)
def test_the_rollup_groups_orders_and_customers_by_ids_and_not_by_names(
    spark, tmp_path, kind
):
    source = write_shop_tables(tmp_path, **SKEW_SCENARIOS[kind])
    with plans_of_all_steps() as plans:
        rollup = reports.geography_rollup(spark, source)
    shuffles = re.findall(
        r"hashpartitioning\(.*", "\n".join([*plans, executed_plan(rollup)])
    )
    large = [keys for keys in shuffles if re.search("order_id#|customer_id#", keys)]
    assert large and not any(re.search("province#|locality#", keys) for keys in large)
    assert_matches_sql(reports.geography_rollup, rollup, source)


def test_the_rollup_counts_once_where_several_ids_name_one_place(spark, tmp_path):
    places = [
        (1, "Centro", 1),
        (2, "Centro", 2),
        (3, None, 1),
        (3, None, 1),
        (4, None, 3),
    ]
    source = append_tables(
        tmp_path,
        customers=[
            (1, "Ana", "Ruiz"),
            (1, "Ana", "Ruiz"),
            (2, None, None),
            (None, "Eva", "Paz"),
        ],
        sales_orders=[
            (1, 1, HIGH_COST_VALUE),
            (1, 1, HIGH_COST_VALUE),
            (1, 2, "5"),
            (2, 1, None),
            (None, 2, "7"),
        ],
        shipments=[
            (order, n) for order in (1, 1, 2, 3, None) for n in (1, 2, 3, 4, 5, 6, None)
        ],
        localities=[*places, (4, "", 3), (5, "Lago", None), (None, "Nada", 1)],
        provinces=[(1, "Sur"), (2, "Sur"), (2, "Sur"), (3, None), (None, "Sur")],
    )
    rollup = reports.geography_rollup(spark, source)
    assert_matches_sql(reports.geography_rollup, rollup, source)
    assert {(row.order_count, row.customer_count) for row in rollup.collect()} == {
        (2, 2)
    }


@contextmanager
def searches_for_hot_keys():
    """Collect the key of every search within the block, once for each table that it scans."""
    scanned = []

    def noted(keys, left, right=None, count_nulls=False):
        scanned.extend(keys * (1 if right is None else 2))
        return find_hot_keys(keys, left, right, count_nulls)

    with mock.patch.object(joins, "find_hot_keys", noted):
        yield scanned


def write_tables_with_empty_feeds(folder, **changed):
    return append_tables(
        write_shop_tables(folder, **changed), order_changes=[], shipment_extract=[]
    )


def test_the_nightly_run_scans_each_key_column_once_for_hot_keys(spark, tmp_path):
    with searches_for_hot_keys() as scanned:
        loads.nightly_listing_publication(
            spark, write_tables_with_empty_feeds(tmp_path)
        )
    assert sorted(scanned) == ["customer_id", "customer_id", "id", "order_id"]


@pytest.mark.parametrize(
    "changed",
    [
        SKEW_SCENARIOS["hot customer"],
        SKEW_SCENARIOS["much repeated order"],
        {"shipments": lambda n: n % 3 == 0 and (7, 1, f"Sol {n}")},
    ],
    ids=["hot customer", "much repeated order", "much shipped order"],
)
def test_the_nightly_view_splits_a_hot_key(spark, tmp_path, changed):
    job = loads.nightly_listing_publication
    source = write_tables_with_empty_feeds(tmp_path, **changed)
    published = job(spark, source)
    assert "salt" in executed_plan(published)
    assert_matches_sql(job, published, source)


def test_null_keys_are_split_for_the_quarantine_but_not_in_the_view(spark, tmp_path):
    source = write_tables_with_empty_feeds(
        tmp_path / "in",
        sales_orders=lambda n: n % 3 == 1 and (n, None, HIGH_COST_VALUE),
        shipments=lambda n: n % 3 == 0 and (None, 1, f"Sol {n}"),
    )
    with plans_of_all_steps() as plans:
        published = loads.nightly_listing_publication(spark, source, tmp_path)
    (quarantining,) = (plan for plan in plans if "no_customer" in plan)
    for key in ("customer_id", "order_id"):
        assert re.search(rf"hashpartitioning\({key}#\w+, salt", quarantining)
    assert "salt" not in executed_plan(published)
    assert_matches_sql(loads.nightly_listing_publication, published, source)
    quarantine = StoredTable(spark, f"{tmp_path}/nightly/unlisted_shipments").read()
    assert_matches_sql(quality.unlisted_shipments, quarantine, source)


def make_recorded_at(n):
    """A time in each of the incremental load's four batches in turn, and now and then none."""
    return ("2024-06-01", "2025-03-01", "2025-09-01", "2025-12-01", None)[n % 5]


def test_a_full_load_searches_once_and_still_splits_hot_keys_in_every_batch(
    spark, tmp_path
):
    source = write_shop_tables(
        tmp_path,
        sales_orders=SKEW_SCENARIOS["hot customer"]["sales_orders"],
        shipments=lambda n: (
            n if n % 3 else 7,
            1,
            f"Sol {n}",
            None,
            make_recorded_at(n),
        ),
    )
    with searches_for_hot_keys() as scanned, plans_of_all_steps() as plans:
        loaded = loads.listing_incremental_load(spark, source)
    assert sorted(scanned) == ["customer_id", "customer_id", "order_id", "order_id"]
    batches = [plan for plan in plans if "batch_no" in plan]
    assert len(batches) == 4
    for key in ("customer_id", "order_id"):
        assert all(
            re.search(rf"hashpartitioning\({key}#\w+, salt", plan) for plan in batches
        )
    assert_matches_sql(loads.listing_incremental_load, loaded, source)


def test_only_batches_with_fewer_orders_than_customers_look_for_their_customers(
    spark, tmp_path
):
    source = append_tables(
        tmp_path,
        customers=[(n, "Ana", f"Ruiz {n}") for n in (None, 1, *range(50))],
        sales_orders=[
            (n or None, n % 60 or None, HIGH_COST_VALUE) for n in (1, *range(500))
        ],
        shipments=[
            (n or None, 1, "Sol 1", None, make_recorded_at(0 if n > 20 else 3))
            for n in (1, *range(600))
        ],
    )
    narrowing = mock.Mock(wraps=joins.narrowed_for_join)
    with mock.patch.multiple(listing, KEY_CELLS=10, narrowed_for_join=narrowing):
        loaded = loads.listing_incremental_load(spark, source)
    narrowed = [call.args[0].columns[1] for call in narrowing.call_args_list]
    # The first batch is large, the next two are empty, and the last is small.
    assert narrowed == ["customer_id", *["customer_id", "given_names"] * 3]
    assert_matches_sql(loads.listing_incremental_load, loaded, source)
