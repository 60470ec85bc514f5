"""Property-based tests of cross-job invariants, using small random tables with duplicate keys."""

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.support import assert_matches_sql, to_multiset, append_tables
from waybook import quality, reports, views

keys = st.sampled_from([1, 2, 3, 4, None])
texts = st.sampled_from(["a", "A ", "ñ", "", None])
costs = st.sampled_from(["20000.0001", "20000", "-3", "70000", None])
times = st.sampled_from(["2025-01-31 23:59:59", "2025-04-01 00:00:00", None])


def table_strategy(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=4, max_size=15)


tables = st.fixed_dictionaries(
    {
        "customers": table_strategy(keys, texts, texts),
        "sales_orders": table_strategy(keys, keys, costs, times),
        "shipments": table_strategy(keys, keys, texts, times, times),
        "localities": table_strategy(keys, texts, keys),
        "provinces": table_strategy(keys, texts),
    }
)

few_examples = settings(
    max_examples=4,
    derandomize=True,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)


@few_examples
@given(tables)
def test_audits_reconcile_listing_before_and_after_view_alter(
    spark, tmp_path_factory, tables
):
    source = append_tables(tmp_path_factory.mktemp("random"), **tables)
    before = to_multiset(views.shipment_listing(spark, source))
    after = to_multiset(views.shipment_listing_geo(spark, source))

    complete = to_multiset(reports.shipment_listing_geo_complete(spark, source))
    assert Counter(row[:6] for row in complete.elements() if row[6] == "ok") == after
    assert Counter(row[:4] for row in complete.elements()) >= before

    reconciled = before.copy()
    for *row, rows_before, rows_after in to_multiset(
        quality.view_alter_diff(spark, source)
    ):
        reconciled[tuple(row)] += rows_after - rows_before
    assert reconciled == Counter(row[:4] for row in after.elements())


@few_examples
@given(tables)
def test_weighted_counts_match_joined_row_counts(spark, tmp_path_factory, tables):
    source = append_tables(tmp_path_factory.mktemp("random"), **tables)
    for job in (reports.geography_rollup, reports.customer_shipping_summary):
        assert_matches_sql(job, job(spark, source), source)
