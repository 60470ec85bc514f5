"""Row numbers and running aggregates for groups too large for one task.

A window sorts each group in a single task, so only non-skewed groups use a plain window here.
Hot groups are range-partitioned into slices that are sorted in parallel. Each slice is then joined
to a small table holding the cumulative totals of the preceding slices.

Group keys must not be null. Hot groups are detected by sampling the keys, which takes an extra
pass. Both paths are exact, so the classification of a borderline group does not affect the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybook.operators.frames import get_shuffle_partitions
from waybook.operators.joins import broadcast_if_few, splittable_join
from waybook.sources.scratch import checkpoint

HOT_GROUP_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_GROUP = 200


def add_global_row_number(rows: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add a 1-based `position` across all rows. Tied rows get consecutive numbers."""
    sliced_df = _assign_sorted_slices(rows, order_by).withColumn(
        "everything", F.col("slice") >= 0
    )
    # A single group has one total per shuffle partition, so broadcast without a size check.
    return _add_row_number_from_slices(sliced_df, ["everything"], F.broadcast).drop(
        "everything", "group_size"
    )


def add_group_row_number(
    rows: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based `position` within each group, and `group_size`.

    `lookup_df`, with one row per group, is inner-joined without reshuffling `rows`.
    """
    regular_df, hot_df, hot_keys_df = _split_off_hot_groups(rows, group_cols)
    ordered_window = Window.partitionBy(group_cols).orderBy(order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = regular_df.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("bigint"),
            "group_size": F.count("*").over(full_window),
        }
    )
    if lookup_df is not None:
        numbered_df = numbered_df.join(lookup_df, group_cols)
    if hot_df is None:
        return numbered_df
    hot_df = _add_row_number_from_slices(
        _assign_sorted_slices(hot_df, [*group_cols, *order_by]),
        group_cols,
        broadcast_if_few,
    )
    if lookup_df is not None:
        hot_df = _join_totals(
            hot_df, lookup_df.join(hot_keys_df, group_cols, "semi"), group_cols
        )
    return numbered_df.unionByName(hot_df)


def running_max(
    rows: DataFrame, group_cols: list[str], order_by: list[Column], value_col: str
) -> DataFrame:
    """Replace `value_col` with its running maximum within each group."""

    def cumulative_max(*partition_cols: str) -> Column:
        ordered_window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return F.max(value_col).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    regular_df, hot_df, _ = _split_off_hot_groups(rows, group_cols)
    result_df = regular_df.withColumn(value_col, cumulative_max(*group_cols))
    if hot_df is None:
        return result_df
    sliced_df = _assign_sorted_slices(hot_df, [*group_cols, *order_by])
    preceding_max_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(F.max(value_col).alias("greatest"))
        .select(
            *group_cols,
            "slice",
            F.max("greatest")
            .over(_preceding_slices_window(group_cols))
            .alias("carried"),
        )
    )
    hot_df = sliced_df.withColumn(value_col, cumulative_max(*group_cols, "slice"))
    hot_df = _join_totals(hot_df, preceding_max_df, [*group_cols, "slice"]).withColumn(
        value_col, F.greatest(value_col, "carried")
    )
    return result_df.unionByName(hot_df.select(rows.columns))


def _split_off_hot_groups(
    rows: DataFrame, group_cols: list[str]
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return (regular rows, hot rows, hot keys). The last two are None if no group is hot."""
    fraction = SAMPLED_ROWS_PER_HOT_GROUP / max(
        HOT_GROUP_ROWS, SAMPLED_ROWS_PER_HOT_GROUP
    )
    sample_df = rows.select(group_cols).sample(fraction, seed=0)
    hot_counts_df = (
        sample_df.groupBy(group_cols)
        .count()
        .filter(F.col("count") > HOT_GROUP_ROWS * fraction)
    )
    hot_keys_df = broadcast_if_few(hot_counts_df.select(group_cols))
    if hot_keys_df.isEmpty():
        return rows, None, None
    regular_df, hot_df = (
        splittable_join(rows, hot_keys_df, group_cols, how) for how in ("anti", "semi")
    )
    return regular_df, hot_df, hot_keys_df


def _join_totals(rows: DataFrame, totals_df: DataFrame, on: list[str]) -> DataFrame:
    return splittable_join(rows, broadcast_if_few(totals_df), on)


def _assign_sorted_slices(rows: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """Add `slice`, non-decreasing in `order_by` order, and `serial`, increasing within each slice.

    The source partition id breaks ties, so large runs of equal rows are also split. Unlike a random
    number, it is stable across task retries. Range bounds are resampled for each query, so the
    slices are checkpointed before being reused.

    Only a slice's first group can start in an earlier slice, so the number of (group, slice) pairs
    is at most the number of shuffle partitions plus the number of hot groups.
    """
    # Set the count explicitly: equal rows compress so well that AQE would coalesce their slices.
    num_slices = get_shuffle_partitions(rows.sparkSession)
    sliced_df = (
        rows.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_slices, *order_by, "origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    return checkpoint(sliced_df.drop("origin"))


def _add_row_number_from_slices(
    sliced_df: DataFrame, group_cols: list[str], broadcast_fn: Callable
) -> DataFrame:
    totals_df = sliced_df.groupBy(*group_cols, "slice").agg(
        F.count("*").alias("slice_size"), F.min("serial").alias("first_serial")
    )
    rows_before = F.zeroifnull(
        F.sum("slice_size").over(_preceding_slices_window(group_cols))
    )
    offsets_df = totals_df.select(
        *group_cols,
        "slice",
        (rows_before - F.col("first_serial") + 1).alias("offset"),
        F.sum("slice_size").over(Window.partitionBy(group_cols)).alias("group_size"),
    )
    return (
        splittable_join(sliced_df, broadcast_fn(offsets_df), [*group_cols, "slice"])
        .withColumn("position", F.col("serial") + F.col("offset"))
        .drop("slice", "serial", "offset")
    )


def _preceding_slices_window(group_cols: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
