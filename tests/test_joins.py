import re

import pytest

from tests.support import (
    assert_same_rows,
    executed_plan,
    max_partition_share,
    count_scanned_rows,
    settings,
)
from waybook.operators.joins import (
    broadcast_if_small,
    narrowed_for_join,
    salted_join,
    splittable_join,
)

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return a single-file DataFrame where 50% of rows share one key and 10% have a null key."""
    path = str(tmp_path_factory.mktemp("skewed") / "rows")
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 <> 1 THEN id END"
    spark.range(ROWS, numPartitions=1).selectExpr(f"{key_expr} AS key").write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.mark.parametrize("join", [salted_join, splittable_join])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_joins_match_plain_join(spark, skewed, as_if_large, join, how):
    right_df = spark.range(200).selectExpr("nullif(id % 100, 0) AS key", "id AS value")
    assert_same_rows(
        join(skewed, right_df, "key", how), skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_evenly(spark, skewed, as_if_large):
    right_df = spark.range(ROWS).toDF("key")
    assert max_partition_share(skewed.join(right_df, "key", "left")) > 0.5
    assert max_partition_share(salted_join(skewed, right_df, "key", "left")) < 0.4


def test_salted_join_distributes_right_side_hot_keys(spark, skewed, as_if_large):
    left_df = spark.range(2 * ROWS).selectExpr("IF(id % 10 = 0, 9, id) AS key", "id")
    joined_df = salted_join(left_df, skewed, "key", right_like=skewed)
    assert_same_rows(joined_df, left_df.join(skewed, "key"))
    assert max_partition_share(joined_df.filter("key = 7")) < 0.6


def test_salted_join_distributes_rows_from_non_file_sources(spark, skewed, as_if_large):
    left_df = spark.range(ROWS, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key"
    )
    joined_df = salted_join(
        left_df, spark.range(ROWS).toDF("key"), "key", left_like=skewed
    )
    assert max_partition_share(joined_df) < 0.4


def test_salted_join_without_hot_keys_does_not_reshuffle_grouped_side(
    spark, as_if_large
):
    uniform_df = spark.range(ROWS).selectExpr("id % 5000 AS key")
    grouped_df = spark.range(ROWS).selectExpr("id % 4000 AS key").groupBy("key").count()
    assert (
        executed_plan(salted_join(uniform_df, grouped_df, "key")).count("Exchange hash")
        == 2
    )


def test_salted_join_broadcasts_small_side_despite_lower_aqe_threshold(spark, skewed):
    grouped_df = spark.range(20).selectExpr("id % 10 AS key").groupBy("key").count()
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, broadcast_conf):
        assert "BroadcastHashJoin" in executed_plan(
            salted_join(skewed, grouped_df, "key")
        )


def test_salted_join_rejects_join_types_that_expose_replicated_rows(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, "key", "full")
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, "key", "left", right_like=skewed)


def test_aqe_splits_skewed_partitions_for_splittable_join_but_not_plain_join(
    spark, as_if_large
):
    left_df = spark.range(ROWS, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, 7, id) AS key", "id"
    )
    grouped_df = spark.range(100).toDF("key").repartition(2).groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in executed_plan(left_df.join(grouped_df, "key"))
        regrouped_df = (
            splittable_join(left_df, grouped_df, "key").groupBy("key").max("id")
        )
        assert "skew=true" in executed_plan(regrouped_df)


def test_broadcast_if_small_uses_size_upper_bound(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(5)

    def is_broadcast(df) -> bool:
        return (
            "broadcast"
            in large_df.join(df, "id")._jdf.queryExecution().analyzed().toString()
        )

    assert is_broadcast(broadcast_if_small(small_df))
    assert not is_broadcast(broadcast_if_small(large_df))
    assert is_broadcast(
        broadcast_if_small(large_df.join(small_df, "id"), no_larger_than=small_df)
    )
    assert not is_broadcast(
        broadcast_if_small(small_df, no_larger_than=small_df, times=10**9)
    )


def test_join_prefilter_handles_large_key_set_without_broadcast(spark):
    large_df = spark.range(3_000_000)
    assert narrowed_for_join(large_df, spark.range(5)).count() == 5
    filtered_df = narrowed_for_join(large_df, spark.range(1000, 2_000_000))
    assert "Exchange" not in executed_plan(filtered_df)
    assert filtered_df.filter("id >= 1000 AND id < 2000000").count() == 1_999_000
    assert filtered_df.count() < 2_000_000


def test_join_prefilter_prunes_sorted_table_scan_despite_outlier_keys(spark, tmp_path):
    spark.range(2_000_000, numPartitions=2).write.parquet(f"{tmp_path}/large")
    keys_df = spark.range(500).selectExpr(
        "IF(id < 2, id * 1e18, 1500000 + 3 * id)::BIGINT AS id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = narrowed_for_join(
            spark.read.parquet(f"{tmp_path}/large"), keys_df
        )
    assert filtered_df.count() == 499
    assert count_scanned_rows(filtered_df) < 100_000


@pytest.mark.parametrize("many", [500, 300_000])
def test_join_prefilter_codegen_stays_within_method_size_limit(
    spark, skewed, capsys, many
):
    keys_df = spark.range(many).selectExpr(
        "id + id DIV 100 * 512 + id % 2 * 1000 AS key"
    )
    keys_df = keys_df.union(spark.range(100).selectExpr("-id * 10000"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        narrowed_for_join(skewed, keys_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 4000


def test_join_prefilter_merges_adjacent_keys_into_range_despite_extreme_keys(
    spark, as_if_large
):
    keys = [-(2**63), *range(100, 200), 2**63 - 1]
    keys_df = spark.createDataFrame([(key,) for key in keys], "id BIGINT")
    filtered_df = narrowed_for_join(keys_df.union(spark.range(100)), keys_df)
    assert (
        filtered_df._jdf.queryExecution().analyzed().toString().lower().count("between")
        == 3
    )
    assert_same_rows(filtered_df, keys_df)
