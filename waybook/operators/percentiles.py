"""Exact percentiles per group, without a full sort of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybook.operators.joins import broadcast_if_few, splittable_join
from waybook.operators.ordering import add_group_row_number

# Log-scale bins are 5% wide, so fewer than 2000 cover the entire 64-bit range.
BINS_PER_LOG_UNIT = 20


def exact_percentile(
    df: DataFrame, group_col: str, value_col: str, percent: int
) -> DataFrame:
    """Return each group's `group_size` and nearest-rank `percentile` for `percent`."""
    return exact_percentiles(df, group_col, value_col, [percent]).drop("percent")


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and `percent`, with `group_size` and `percentile`.

    A histogram locates the bin containing each target rank, and only that bin is sorted by value.
    `df` is read several times and must have no nulls in `group_col` or `value_col`.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError("percentiles must be from 1 to 100")
    bin_id = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT
    )
    binned_df = df.select(group_col, value_col, bin_id.alias("band"))
    group_window = Window.partitionBy(group_col)
    target_bins_df = (
        binned_df.groupBy(group_col, "band")
        .count()
        .withColumn("group_size", F.sum("count").over(group_window))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - F.col("count")
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percents)))))
        .withColumn("rank", F.expr("(group_size * percent + 99) DIV 100 - below"))
        .filter("rank BETWEEN 1 AND count")
        .selectExpr(group_col, "band", "percent", "rank", "group_size AS all_rows")
    )
    candidates_df = splittable_join(
        binned_df, broadcast_if_few(target_bins_df), [group_col, "band"]
    )
    ranked_df = add_group_row_number(
        candidates_df, [group_col, "percent"], [F.asc(value_col)]
    )
    percentiles_df = ranked_df.filter("position = rank")
    return percentiles_df.selectExpr(
        group_col, "percent", "all_rows AS group_size", f"{value_col} AS percentile"
    )
