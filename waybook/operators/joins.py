"""Skew-resistant joins and size-checked broadcast helpers.

The joins return the same result as `left.join(right, on, how)`. Pass the skewed side as `left`.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.functions.names import quoted
from waybook.operators.frames import (
    estimate_task_count,
    get_broadcast_threshold,
    size_in_bytes,
)
from waybook.operators.salting import HotKeys, find_hot_keys, with_salts
from waybook.sources.scratch import checkpoint

# Tables up to this size are broadcast even when automatic broadcasting is disabled.
TINY_TABLE_BYTES = 1 << 20

MAX_BROADCAST_ROWS = 200_000

# Key filters are pushed down as at most KEY_RANGES ranges, built from up to about KEY_CELLS values.
# Spark generates one method per filter, and the JVM does not JIT-compile methods over 8,000 bytes.
# With several dozen ranges the scan is interpreted, which costs microseconds per row.
KEY_RANGES = 16
KEY_CELLS = 200_000

# High-cardinality keys are binned by dropping one of these numbers of low bits.
BIN_SHIFT_BITS = range(0, 64, 8)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
    hot: HotKeys | None = None,
    sized_by: tuple[DataFrame, ...] = (),
) -> DataFrame:
    """Join with hot keys salted across tasks, or use a regular join if there are none.

    Hot key detection scans the key columns, and is skipped if either side is small. It reads
    `left`, or `left_like`, a cheaper proxy with the same keys. An inner join also counts the keys
    of `right_like`, if given. Pass precomputed `hot` keys to skip the scan.

    For narrow inputs, set `sized_by` to tables that bound their row counts. The task count then
    scales with those rows, keeping per-task memory bounded.
    """
    if how != "inner" and (
        how not in ("left", "semi", "anti") or right_like is not None
    ):
        raise ValueError(f"this {how} join would show the rows that salting copies")
    keys = [on] if isinstance(on, str) else on
    left_like = left if left_like is None else left_like
    if is_small(left_like):
        return left.join(right, keys, how)
    if is_small(right):
        # Without the hint, AQE may still turn this into an unsalted shuffle join.
        return left.join(F.broadcast(right), keys, how)
    if hot is None:
        hot = find_hot_keys(
            keys, left_like, right_like, count_nulls=how in ("left", "anti")
        )
    salt_cols = ["salt"] if hot.left or hot.right else []
    if salt_cols:
        left, right = with_salts(left, right, keys, hot)
    if sized_by and (num_partitions := estimate_task_count(*sized_by)):
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left, right)
        )
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def find_join_hot_keys(
    key: str, left: DataFrame, right: DataFrame | None = None, count_nulls: bool = False
) -> HotKeys:
    """Find the hot keys on both sides of a join. A small `left` needs no salting and yields none."""
    return (
        HotKeys({}, {})
        if is_small(left)
        else find_hot_keys([key], left, right, count_nulls)
    )


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions, for inputs too expensive to sample.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next step
    does not reuse their partitioning. Grouping by the join key just before or after the join
    silently disables this. Adding a copy of the key as an extra join key gives the same matches
    while preventing other steps from sharing the join's partitioning.
    """
    keys = [on] if isinstance(on, str) else on
    # A plain alias would be optimized away.
    key_copy = F.greatest(keys[0], keys[0])
    left = left.withColumn("key_copy", key_copy)
    right = right.withColumn("key_copy", key_copy)
    return left.join(right, [*keys, "key_copy"], how).drop("key_copy")


def narrowed_for_join(
    large: DataFrame, keys: DataFrame, counts: list[int] | None = None
) -> DataFrame:
    """Prefilter `large` by `keys`, a single integer column, without shuffling `large`.

    Range predicates covering the keys are pushed down to the scan, which skips most of a table
    sorted by key. If there are few keys, a broadcast semi join also drops the remaining unmatched
    rows. Pass `counts` from `approx_bin_counts` to skip one of the two passes over `keys`.
    """
    if is_small(large):
        return large
    (key,) = keys.columns
    counts = counts or keys.agg(approx_bin_counts(key)).first()[0]
    shift = next(
        shift for shift, count in zip(BIN_SHIFT_BITS, counts) if count <= KEY_CELLS
    )
    distinct_bins = (
        keys.dropna().select(_key_bin(key, shift).alias(key)).distinct().toArrow()
    )
    if not distinct_bins:
        return large.limit(0)
    sorted_bins = np.sort(distinct_bins[key].to_numpy())
    # Splitting between consecutive values would add a range without excluding anything.
    gaps = np.diff(sorted_bins).view(np.uint64) - np.uint64(1)
    widest_gaps = np.argsort(gaps)[::-1][: min(KEY_RANGES - 1, np.count_nonzero(gaps))]
    range_predicate = " OR ".join(
        f"{quoted(key)} BETWEEN {int(bins[0]) << shift} AND {(int(bins[-1]) + 1 << shift) - 1}"
        for bins in np.split(sorted_bins, np.sort(widest_gaps) + 1)
    )
    if shift:
        return large.filter(range_predicate)
    broadcast_keys_df = F.broadcast(large.sparkSession.createDataFrame(distinct_bins))
    return large.filter(range_predicate).join(broadcast_keys_df, key, "semi")


def approx_bin_counts(key: str) -> Column:
    """Estimate the distinct bins of `key` per `BIN_SHIFT_BITS` entry; the first is its cardinality."""
    return F.array(
        *(F.approx_count_distinct(_key_bin(key, shift)) for shift in BIN_SHIFT_BITS)
    )


def _key_bin(key: str, shift: int) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), shift)


def broadcast_if_small(
    frame: DataFrame, no_larger_than: DataFrame | None = None, times: int = 1
) -> DataFrame:
    """Add a broadcast hint to `frame` if it is small; otherwise return it unchanged.

    Spark estimates a join's size as the product of its inputs. If `frame` is a join result, pass a
    bounding table as `no_larger_than`; its size multiplied by `times` is checked instead.
    """
    bound_df = frame if no_larger_than is None else no_larger_than
    max_bytes = max(get_broadcast_threshold(frame.sparkSession), TINY_TABLE_BYTES)
    return F.broadcast(frame) if size_in_bytes(bound_df) * times <= max_bytes else frame


def broadcast_if_few(frame: DataFrame) -> DataFrame:
    """Materialize a narrow `frame` of unknown size, and broadcast it if it has few enough rows."""
    materialized_df = checkpoint(frame)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def prevent_broadcast_if_small(frame: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Prevent `frame` from being broadcast when all `inputs` of its join are small.

    Spark overestimates a side that is itself a join, and would broadcast the larger side instead.
    """
    return frame.hint("shuffle_hash") if all(map(is_small, inputs)) else frame


def is_small(frame: DataFrame) -> bool:
    """Return whether the file-based size estimate of `frame` is within the broadcast threshold."""
    return size_in_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)
