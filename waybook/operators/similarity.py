"""Similarity self-join for strings within edit distance two, without comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, so any match contains
all the others unchanged and at nearly the same offsets. Hashing each set of unchanged segments
gives signatures that matching strings always share and dissimilar ones rarely do. This follows
Pass-Join (Li et al., VLDB 2012), with several segments per signature because names share whole words.

When many strings share a signature, e.g. through a common prefix, they differ only in the two
excluded segments. Those are split recursively until every signature is rare or the remainder is
too short to split further.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.operators.frames import (
    get_shuffle_partitions,
    repartition_for_parallelism,
    union_by_name,
)
from waybook.operators.joins import broadcast_if_few, salted_join, splittable_join
from waybook.sources.scratch import checkpoint

MAX_DISTANCE = 2
SEGMENTS = 6

# Up to this block size, a string needs fewer direct comparisons than it would have signatures.
SMALL_BLOCK_ROWS = 64

# Skew threshold: signatures with more strings than this are split, as are strings with more ids.
CROWD = 64

# Possible effects of two edits on the longer string of a pair, as (shift of the segments between
# the two edited ones, length increase). Two edits in one segment are covered by pairing it with
# an adjacent segment.
EDIT_EFFECTS = ((0, 0), (1, 0), (-1, 0), (0, 1), (1, 1), (1, 2))


def find_similar_pairs(
    df: DataFrame,
    block_cols: list[str],
    max_distance: int,
    small_block_rows: int = SMALL_BLOCK_ROWS,
    crowd: int = CROWD,
) -> DataFrame:
    """Find pairs of distinct ids in each block whose texts are within `max_distance` edits.

    `df` must have `block_cols`, `id` and `text`, all non-null, and is scanned several times. The
    result is exact, with one row per block and pair: `block_cols`, `id_a` < `id_b`, and their
    minimum `distance`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    multi_id_blocks = (
        df.groupBy(*block_cols)
        .agg(
            (F.count("*") > small_block_rows).alias("crowded"),
            F.expr("min(id) < max(id) shared"),
        )
        .filter("shared")
    )
    df = checkpoint(salted_join(df, multi_id_blocks.drop("shared"), block_cols))
    small_blocks = df.filter("NOT crowded").drop("crowded")
    large_blocks = df.filter("crowded").drop("crowded")
    distance = F.levenshtein("text", "other_text", max_distance)
    pairs = (
        small_blocks.hint("merge")
        .join(_with_other_prefix(small_blocks), block_cols)
        .filter("id < other_id")
    )
    if not large_blocks.isEmpty():
        pairs = pairs.unionByName(
            _search(large_blocks, block_cols, distance >= 0, crowd)
        )
    return (
        pairs.filter(distance >= 0)
        .groupBy(
            *block_cols,
            F.expr("least(id, other_id) id_a"),
            F.expr("greatest(id, other_id) id_b"),
        )
        .agg(F.min(distance).alias("distance"))
    )


def _search(
    df: DataFrame, block_cols: list[str], is_match: Column, crowd: int
) -> DataFrame:
    """Match rows by signature, deduplicating texts first so that each is searched only once."""
    texts = checkpoint(
        repartition_for_parallelism(
            df.groupBy(*block_cols, "text").agg(F.count("*").alias("ids"))
        )
    )
    similar_pairs = (
        find_candidate_pairs(texts, block_cols, crowd)
        .filter("length(text) < length(other_text) OR text < other_text")
        .filter(is_match)
        .distinct()
    )
    self_pairs = texts.filter("ids > 1").selectExpr(
        "*", "text AS other_text", "ids AS other_ids"
    )
    return _expand_to_id_pairs(
        df, similar_pairs.unionByName(self_pairs), block_cols, crowd
    )


def find_candidate_pairs(
    texts: DataFrame, block_cols: list[str], crowd: int = CROWD
) -> DataFrame:
    """Return candidate pairs of `texts`, one row per shared signature, with no false negatives."""
    initial = texts.withColumns(
        {"rest": F.col("text"), "signature": F.xxhash64(*block_cols)}
    )
    shorter = initial.withColumn("growth", F.lit(0))
    longer = initial.withColumn(
        "growth", F.explode(F.lit(list(range(MAX_DISTANCE + 1))))
    )
    pairs = []
    while True:
        shorter, longer = _extend_signatures(
            shorter, EDIT_EFFECTS[:1]
        ), _extend_signatures(longer, EDIT_EFFECTS)
        splittable_counts = (
            shorter.filter(F.length("rest") > MAX_DISTANCE).groupBy("signature").count()
        )
        hot_signatures = broadcast_if_few(
            splittable_counts.filter(F.col("count") > crowd).select("signature")
        )
        # Without the hint, Spark could underestimate the exploded signatures and broadcast them.
        rare = splittable_join(shorter, hot_signatures, "signature", "anti").hint(
            "merge"
        )
        other_texts = longer.selectExpr(
            *block_cols, "signature", "text AS other_text", "ids AS other_ids"
        )
        matched = splittable_join(other_texts, rare, ["signature", *block_cols])
        pairs.append(
            matched.select(*block_cols, "text", "ids", "other_text", "other_ids")
        )
        if hot_signatures.isEmpty():
            return union_by_name(pairs)
        shorter, longer = (
            checkpoint(splittable_join(side, hot_signatures, "signature", "semi"))
            for side in (shorter, longer)
        )


def _expand_to_id_pairs(
    df: DataFrame, pairs: DataFrame, block_cols: list[str], crowd: int
) -> DataFrame:
    """Expand text pairs to id pairs, salting the ids of the more frequent text to limit skew."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    pairs = checkpoint(
        pairs.selectExpr(
            *block_cols,
            "IF(ids < other_ids, other_text, text) AS text",
            "IF(ids < other_ids, text, other_text) AS other_text",
            f"least(ceil(greatest(ids, other_ids) / {crowd:d}), {16 * num_partitions}) AS slices",
        )
    )
    salted = splittable_join(df, pairs, [*block_cols, "text"])
    salted = salted.withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
    replicated = splittable_join(
        _with_other_prefix(df), pairs, [*block_cols, "other_text"]
    )
    replicated = replicated.withColumn(
        "slice", F.expr("explode(sequence(0L, slices - 1))")
    )
    # This join has a high fan-out, so its small input partitions must not be coalesced.
    join_keys = [*block_cols, "text", "other_text", "slice"]
    id_pairs = (
        salted.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(replicated, join_keys)
    )
    return id_pairs.filter("id <> other_id").drop("slice", "slices")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"id": "other_id", "text": "other_text"})


def _extend_signatures(texts: DataFrame, effects: tuple) -> DataFrame:
    """Generate one row per text, pair of edited segments in `rest`, and edit effect.

    The unedited segments are hashed into `signature`, and the edited pair becomes the new `rest`.
    """
    patterns = {
        (first, second, shift if second > first + 1 else 0, growth)
        for first, second in itertools.combinations(range(SEGMENTS), 2)
        for shift, growth in effects
    }
    patterns_sql = ", ".join(
        f"struct({first} AS first, {second} AS second, {shift} AS shift, {growth} AS grows_by)"
        for first, second, shift, growth in sorted(patterns)
    )

    def build_offset_sql(segment: str, shift_expr: str = "0") -> str:
        return f"(int(cut_length * ({segment}) DIV {SEGMENTS}) + {shift_expr})"

    boundaries = [
        "0",
        build_offset_sql("first"),
        build_offset_sql("first + 1", "shift"),
        build_offset_sql("second", "shift"),
        build_offset_sql("second + 1", "growth"),
        "length(rest)",
    ]
    parts = [
        f"substr(rest, {start} + 1, {end} - {start})"
        for start, end in itertools.pairwise(boundaries)
    ]
    signature = (
        f"xxhash64(signature, cut_length, first, second, {', '.join(parts[::2])})"
    )
    return (
        texts.selectExpr("*", f"inline(array({patterns_sql}))")
        .filter("grows_by = growth")
        .withColumn("cut_length", F.expr("bigint(length(rest)) - growth"))
        .withColumns(
            {"signature": F.expr(signature), "rest": F.expr(" || ".join(parts[1::2]))}
        )
        .select(texts.columns)
    )
