import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, make_df
from waybook import loads, reports
from waybook.operators import ordering
from waybook.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    running_max,
)
from waybook.operators.percentiles import exact_percentile

COLUMNS = ["key", "at", "value"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two hot keys (one with only duplicate rows) and many small groups."""
    rng = random.Random(1)
    keys = [rng.choice([1, 1, rng.randrange(3, 60)]) for _ in range(1500)]
    values = [rng.choice([None, at + rng.randrange(99)]) for at in range(1500)]
    unique_rows = list(zip(keys, range(1500), values))
    all_rows = unique_rows + [(2, None, 5)] * 900
    rng.shuffle(all_rows)
    return make_df(spark, all_rows, "key BIGINT, at BIGINT, value BIGINT").repartition(
        4
    )


@pytest.fixture(params=[0, 100, 10_000], ids=["all hot", "two hot", "none hot"])
def hot_rows(request, monkeypatch):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", request.param)


def test_global_row_number_matches_unpartitioned_window(rows, as_if_large):
    order_by = [F.desc("value"), F.asc_nulls_last("at")]
    expected_df = rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert_same_rows(
        add_global_row_number(rows, order_by).select(expected_df.columns), expected_df
    )


def test_global_row_number_distributes_duplicates_across_partitions(rows, as_if_large):
    numbered_df = add_global_row_number(rows.filter("key = 2"), [F.asc("at")])
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 600


def test_group_row_number_matches_window_function(spark, rows, as_if_large, hot_rows):
    labels_df = spark.range(2, 50).selectExpr("id AS key", "-id AS label")
    window = Window.partitionBy("key")
    expected_df = (
        rows.withColumn("position", F.row_number().over(window.orderBy("at")))
        .withColumn("group_size", F.count("*").over(window))
        .join(labels_df, "key")
    )
    numbered_df = add_group_row_number(rows, ["key"], [F.asc("at")], labels_df)
    assert_same_rows(numbered_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_running_max_matches_window_function(rows, as_if_large, hot_rows, direction):
    window = Window.partitionBy("key").orderBy(direction("at"))
    expected_df = rows.withColumn("value", F.max("value").over(window))
    result_df = running_max(rows, ["key"], [direction("at")], "value")
    assert_same_rows(result_df.select(COLUMNS), expected_df)


def test_global_row_number_has_no_gaps_after_task_retries(rows, as_if_large):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost executor, made up for the test")

    numbered_df = add_global_row_number(
        rows.mapInArrow(fail_once, rows.schema), [F.asc("at")]
    )
    assert sorted(row.position for row in numbered_df.collect()) == list(range(1, 2401))


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_exact_percentile_matches_percentile_disc(rows, as_if_large, percent):
    values_df = rows.selectExpr("key", "value - 700 AS value").dropna()
    percentile_expr = F.expr(
        f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY value)"
    )
    expected_df = values_df.groupBy("key").agg(F.count("*"), percentile_expr)
    assert_same_rows(exact_percentile(values_df, "key", "value", percent), expected_df)


@pytest.mark.parametrize(
    "job",
    [
        reports.order_cost_allocation,
        reports.locality_cost_outliers,
        reports.listing_cost_at_dispatch,
        loads.locality_manifest_pages,
    ],
)
def test_jobs_match_reference_sql_when_hot_groups_are_split(
    spark, sample, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 3)
    assert_matches_sql(job, job(spark, sample), sample)
