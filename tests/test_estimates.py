import itertools
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    append_tables,
    make_df,
    max_partition_share,
    run_sql,
    settings,
)
from waybook import estimates
from waybook.estimates.summaries import estimate_customers_from_sketches
from waybook.operators import frames
from waybook.operators.sampling import sample_per_group
from waybook.plans.listing import LISTING_INPUTS, join_shipments
from waybook.plans.weights import (
    get_listed_orders,
    compute_order_weights,
    get_shipped_orders,
)
from waybook.sources.stored import StoredTable
from waybook.sources.tables import SCHEMAS, open_tables

GEO_ROWS_SQL = """
    SELECT p.id AS province_id, c.id AS customer_id, s.order_id, c.given_names, c.surnames, o.cost,
        s.address, s.shipped_at
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
    JOIN localities l ON l.id = s.locality_id
    JOIN provinces p ON p.id = l.province_id
"""


@pytest.fixture(params=["odd", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def listed(source):
    return run_sql(source, GEO_ROWS_SQL).to_pylist()


def test_customer_estimates_are_accurate_and_match_stored_sketches(
    spark, source, listed, tmp_path
):
    ids_by_group = {}
    for row in listed:
        for period in (
            (f"{row['shipped_at']:%Y-%m}", "all") if row["shipped_at"] else ()
        ):
            ids_by_group.setdefault((row["province_id"], period), []).append(
                row["customer_id"]
            )

    result_df = estimates.approx_customers_by_province(spark, source, tmp_path)
    for province_id, period, listing_rows, estimate in result_df.collect():
        customer_ids = ids_by_group.pop((province_id, period))
        assert listing_rows == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)
    assert not ids_by_group
    sketches_df = StoredTable(spark, f"{tmp_path}/customer_sketches").read()
    assert_same_rows(estimate_customers_from_sketches(sketches_df), result_df)


def test_percentiles_are_observed_costs_within_rank_tolerance(spark, source, listed):
    costs = {}
    for row in listed:
        if row["cost"] is not None:
            costs.setdefault(row["province_id"], []).append(row["cost"])

    result = sorted(estimates.approx_cost_percentiles(spark, source).collect())
    assert [row[:2] for row in result] == list(
        itertools.product(sorted(costs), (50, 75, 90, 99))
    )
    for province_id, pct, count, estimate in result:
        assert count == len(costs[province_id])
        assert estimate in costs[province_id]
        assert (
            100 * sum(cost <= estimate for cost in costs[province_id])
            >= (pct - 0.5) * count
        )
        assert (
            100 * sum(cost < estimate for cost in costs[province_id])
            <= (pct + 0.5) * count
        )


def test_percentiles_preserve_decimal_precision(spark, tmp_path):
    costs = [Decimal(9 * 10**14) + Decimal(n) / 10_000 for n in range(200)]
    source = append_tables(
        tmp_path,
        customers=[(1, "Ana", "Ruiz")],
        sales_orders=[(n, 1, cost) for n, cost in enumerate(costs)],
        shipments=[(n, 1, "Sol 1") for n in range(200)],
        localities=[(1, "Centro", 1)],
        provinces=[(1, "Sur")],
    )
    expected = {(1, pct, 200, costs[2 * pct - 1]): 1 for pct in (50, 75, 90, 99)}
    assert to_multiset(estimates.approx_cost_percentiles(spark, source)) == expected


def test_audit_sample_is_stratified_by_province_and_representative(
    spark, source, listed
):
    fields = ("order_id", "given_names", "surnames", "cost", "address")
    sampled_rows = estimates.high_cost_audit_sample(spark, source).collect()
    high_cost_rows = [row for row in listed if (row["cost"] or 0) > 20000]
    province_ids = {row["province_id"] for row in high_cost_rows}
    assert {row.province_id for row in sampled_rows} == province_ids

    def count_occurrences(rows) -> Counter:
        return Counter(tuple(row[field] for field in fields) for row in rows)

    def ecdf(rows, amount) -> float:
        return sum(row["cost"] <= amount for row in rows) / len(rows)

    for province_id in province_ids:
        population = [
            row for row in high_cost_rows if row["province_id"] == province_id
        ]
        sample = [row for row in sampled_rows if row.province_id == province_id]
        assert len(sample) == min(100, len(population))
        assert {row.population_rows for row in sample} == {len(population)}
        assert count_occurrences(sample) <= count_occurrences(population)
        for amount in {row["cost"] for row in population}:
            assert abs(ecdf(sample, amount) - ecdf(population, amount)) <= 0.27


def test_audit_sample_depends_on_seed_not_row_order(spark, sample):
    tables = {name: spark.read.parquet(f"{sample}/{name}.parquet") for name in SCHEMAS}
    shuffled_tables = {
        name: df.orderBy(F.rand(1)).repartition(3) for name, df in tables.items()
    }
    baseline = to_multiset(estimates.high_cost_audit_sample(spark, tables))
    assert (
        to_multiset(estimates.high_cost_audit_sample(spark, shuffled_tables))
        == baseline
    )
    assert (
        to_multiset(estimates.high_cost_audit_sample(spark, tables, seed=7)) != baseline
    )


def test_sample_per_group_is_uniform_with_duplicate_rows(spark):
    n_groups = 600
    values = [0] * 30 + list(range(1, 61))
    df = make_df(
        spark,
        [(g, value) for g in range(n_groups) for value in values],
        "g INT, value INT",
    )
    sampled_df = sample_per_group(df, "g", 9, seed=1)
    duplicate_counts_df = sampled_df.groupBy("g").agg(F.expr("count_if(value = 0) n"))
    mean, variance = duplicate_counts_df.agg(F.avg("n"), F.variance("n")).first()
    # Hypergeometric mean and variance for 9 draws from 30 duplicates and 60 unique rows.
    assert mean == pytest.approx(3, abs=0.2)
    assert variance == pytest.approx(2 * 81 / 89, abs=0.35)


def test_listing_count_join_parallelism_scales_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200, raising=False)
    append_tables(
        tmp_path,
        customers=[(n % 900,) for n in range(1000)],
        sales_orders=[(n % 1900, n % 1000 if n % 3 else 7) for n in range(2000)],
        shipments=[(n % 2100 or None, n % 50 or None) for n in range(3000)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tables = open_tables(spark, tmp_path, *LISTING_INPUTS)
        job = estimates.approx_dominant_keys
        weighted_df = join_shipments(
            compute_order_weights(tables), tables, grouped=True
        )
        for joined_df in (
            get_listed_orders(tables),
            get_shipped_orders(tables),
            weighted_df,
        ):
            assert max_partition_share(joined_df) < 0.25
        assert_matches_sql(job, job(spark, tmp_path), tmp_path)
