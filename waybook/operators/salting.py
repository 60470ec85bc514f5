"""Detect hot join keys and add a `salt` column to both sides to split them.

Salt expressions are built as SQL text so DataFrames and persistent view definitions can share them.
"""

import math
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybook.functions.names import quoted
from waybook.operators.frames import (
    get_shuffle_partitions,
    size_in_bytes,
    union_by_name,
)

# A key is hot if its rows would fill at least this fraction of an average shuffle partition.
HOT_KEY_PARTITIONS = 0.25
SALTS_PER_PARTITION = 16

# Sample about this many bytes of the key columns, with a minimum fraction for very large inputs.
SAMPLE_BYTES = 256 << 10
MIN_SAMPLE_FRACTION = 1e-3

# Preserves the origin for `build_row_origin_sql` after joins, where file metadata is unavailable.
ROW_ORIGIN_COLUMN = "row_origin"

# `xxhash64` returns its seed for a null key.
NULL_HASH = 42


class HotKeys(NamedTuple):
    """Salt counts by key hash, with each hot key listed under the side that has most of its rows."""

    left: dict[int, int]
    right: dict[int, int]

    def for_inner_join(self) -> "HotKeys":
        """Exclude the null key, whose rows an inner join drops before the shuffle."""
        return HotKeys(
            *({key: n for key, n in side.items() if key != NULL_HASH} for side in self)
        )

    def for_lookup(self) -> "HotKeys":
        """Assign all hot keys to the left side, for a right side reduced to one row per key."""
        return HotKeys(self.left | self.right, {})


def find_hot_keys(
    keys: list[str],
    left: DataFrame,
    right: DataFrame | None = None,
    count_nulls: bool = False,
) -> HotKeys:
    """Detect hot keys from a sample. Sampling error affects only partitioning, not correctness.

    Null keys matter only for joins that keep unmatched rows; others drop them before the shuffle.
    """
    sides = [side.select(keys) for side in (left, right) if side is not None]
    if sides[0].dtypes != sides[-1].dtypes:
        # Equal keys of different types hash differently, so the salts would not match.
        return HotKeys({}, {})
    fraction = SAMPLE_BYTES / (sum(map(size_in_bytes, sides)) + 1)
    sample_df = union_by_name(
        (side if count_nulls else side.dropna())
        .sample(min(1.0, max(fraction, MIN_SAMPLE_FRACTION)), seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"), F.lit(is_right).alias("is_right"))
        for side, is_right in zip(sides, (False, True))
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    max_hot_keys = math.floor(num_partitions / HOT_KEY_PARTITIONS)
    # The rollup's grand total has the highest count and a null hash, so it sorts first.
    key_counts_df = sample_df.rollup("key_hash").agg(
        F.count("*").alias("rows"), F.count_if("is_right")
    )
    ranked_df = key_counts_df.filter("rows > 2").orderBy(F.desc("rows"), "key_hash")
    top_counts = ranked_df.take(1 + max_hot_keys)

    hot_keys = HotKeys({}, {})
    for key_hash, row_count, right_count in top_counts[1:]:
        partitions_filled = num_partitions * row_count / top_counts[0].rows
        if partitions_filled >= HOT_KEY_PARTITIONS:
            side = hot_keys.right if 2 * right_count > row_count else hot_keys.left
            side[key_hash] = math.ceil(partitions_filled * SALTS_PER_PARTITION)
    return hot_keys


def with_salts(
    left: DataFrame, right: DataFrame, keys: list[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides. Joining on it along with `keys` gives the same matches.

    A hot key's rows are distributed across its salts on one side and replicated on the other.
    """
    if left.select(keys).dtypes != right.select(keys).dtypes:
        hot_keys = HotKeys({}, {})

    def add_salt(df: DataFrame, split_keys: dict, replicated_keys: dict) -> DataFrame:
        origin_sql = build_row_origin_sql(df) if split_keys else "0"
        return df.withColumn(
            "salt",
            F.expr(build_salt_sql(keys, split_keys, replicated_keys, origin_sql)),
        )

    return add_salt(left, hot_keys.left, hot_keys.right), add_salt(
        right, hot_keys.right, hot_keys.left
    )


def build_salt_sql(
    keys: list[str], split_keys: dict, replicated_keys: dict, origin_sql: str
) -> str:
    """Build the SQL for a row's salt, exploding to one row per salt for `replicated_keys`."""
    # Hash the origin, or a hot key on every second row would use only every second salt.
    salt_sql = (
        f"coalesce(pmod(hash({origin_sql}), {_build_salt_lookup_sql(keys, split_keys)}), 0)"
        if split_keys
        else "0"
    )
    if not replicated_keys:
        return salt_sql
    return f"explode(sequence({salt_sql}, coalesce({_build_salt_lookup_sql(keys, replicated_keys)} - 1, {salt_sql})))"


def build_row_origin_sql(df: DataFrame) -> str:
    """Build SQL for a number that varies among duplicate rows and is stable across task retries.

    Uses the file position for file-backed rows. Otherwise it falls back to the partition id, which
    prevents Spark from pushing later filters down past this expression.
    """
    if ROW_ORIGIN_COLUMN in df.columns:
        return ROW_ORIGIN_COLUMN
    return build_file_origin_sql(df) or "spark_partition_id()"


def build_file_origin_sql(df: DataFrame) -> str | None:
    """Build SQL for each row's file position, or return None if file metadata is unavailable."""
    try:
        metadata_fields = (
            df.select(df.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        return None
    if "row_index" in metadata_fields:
        return "_metadata.row_index"
    return "xxhash64(_metadata.file_path, _metadata.file_block_start)"


def with_row_origin(df: DataFrame) -> DataFrame:
    """Add `ROW_ORIGIN_COLUMN` to file-backed rows. The optimizer prunes it if no salt uses it."""
    origin_sql = build_file_origin_sql(df)
    return df.withColumn(ROW_ORIGIN_COLUMN, F.expr(origin_sql)) if origin_sql else df


def _build_salt_lookup_sql(keys: list[str], salt_counts: dict[int, int]) -> str:
    """Build SQL for a row's salt count, or null. Map lookups are linear, so check a set first."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hash_literals = ", ".join(f"{key}L" for key in salt_counts)
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in salt_counts.items()
    )
    return f"IF({key_hash} IN ({hash_literals}), map({map_entries})[{key_hash}], NULL)"
