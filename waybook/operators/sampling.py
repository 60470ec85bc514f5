"""Deterministic stratified sampling with a fixed sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows from each group, uniformly and without replacement.

    Each row is assigned an exponential arrival time from a hash of its values, and the earliest
    rows are selected, so the result is independent of row order and partitioning. Duplicate rows
    are counted first. Only their earliest `sample_size` times can be selected, and those are
    generated in order: with n duplicates remaining, the next gap is exponential with rate n.

    The result includes each group's `population_rows`. Group keys must not be null.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    def add_exponential_gap(acc: Column, copy_index: Column) -> Column:
        top_bits = F.shiftrightunsigned(F.xxhash64("row_hash", copy_index), 11)
        return acc - F.log((top_bits + 1) / 2.0**53) / (
            F.col("copies") - copy_index + 1
        )

    arrivals = (
        row_counts.withColumn("row_hash", F.xxhash64(F.lit(seed), *hash_inputs))
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(sample_size)))),
        )
        .withColumn(
            "time",
            F.aggregate(F.sequence(F.lit(1), "copy"), F.lit(0.0), add_exponential_gap),
        )
    )
    # Spark also applies the row_number limit within each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy("time", "row_hash")
    )
    sampled = (
        arrivals.withColumn("draw", row_number)
        .filter(F.col("draw") <= sample_size)
        .select(df.columns)
    )
    return (
        row_counts.groupBy(group_col)
        .agg(F.sum("copies").alias("population_rows"))
        .join(sampled, group_col)
    )
