"""Near-duplicate detection: Circulant MinHash, LSH banding, then exact Jaccard similarity.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a bucket
are candidates, but a bucket of n near-duplicates needs only about n edges, not all pairs. Each node
therefore first samples two random neighbors from small tiles of its buckets, which is enough to
connect a group of any size. A final sweep compares the nodes outside a bucket's largest component
with all others, tile by tile. A pair that shares a bucket is thus skipped only if it is already
connected or provably below the threshold. Every edge is verified on the full shingle sets.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.llm.batches import (
    to_object_array,
    combine_hashes,
    rebatch_by_bytes,
    rebatch_by_key,
)
from waybook.llm.circulant import (
    SKETCH_SCHEMA,
    Banding,
    shingle_hashes,
    shingle_set,
    compute_sketches,
)
from waybook.llm.columns import id_column, text_column
from waybook.operators.components import connected_components
from waybook.operators.joins import broadcast_if_few, salted_join, splittable_join
from waybook.sources.scratch import checkpoint

# Target number of nodes per tile, the subset of a bucket that is compared pairwise in one task.
PROPOSAL_TILE = 32
SWEEP_TILE = 256

# Above this many nodes outside a bucket's largest component, pruning by shingle overlap is cheaper
# than comparing them all.
CROWD = 2048

_ROUNDING_MARGIN = 1e-12


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    banding: Banding | None = None,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each document (`doc_id`, `text`).

    Each document is represented by its distinct shingles of `width` words, with A-Z lowercased; a
    shorter document forms a single shingle. Two documents are linked if their Jaccard similarity
    is at least `threshold`. `component_id` is the smallest id in the connected component, and the
    document with that id is marked `kept`. By default, `banding` is derived from the threshold.

    Null texts and texts without words have no shingles and match nothing. Rows are deduplicated by
    id, keeping one whose text sorts first. Rows with a null id cannot be linked; each is kept, with
    a null component. Empty input returns an empty DataFrame.
    """
    return _compute_groups(_deduplicate_by_id(docs), threshold, width, banding)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    banding: Banding | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` keeps, with all their columns."""
    rows = _deduplicate_by_id(docs)
    duplicate_ids = (
        _compute_groups(rows, threshold, width, banding)
        .filter("NOT kept")
        .selectExpr("doc_id AS id")
    )
    # Null ids never match, and would skew a shuffle join by all landing in one partition.
    non_null_rows = rows.filter("id IS NOT NULL").join(
        broadcast_if_few(duplicate_ids), "id", "anti"
    )
    return non_null_rows.unionByName(rows.filter("id IS NULL")).select("row.*")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by id, returning `id` and a `row` struct. Only duplicate-id rows are shuffled."""
    rows = docs.select(id_column("doc_id").alias("id"), F.struct("*").alias("row"))
    id_counts = rows.filter("id IS NOT NULL").groupBy("id").count()
    duplicate_ids = broadcast_if_few(id_counts.filter("count > 1").select("id"))
    if duplicate_ids.isEmpty():
        return rows
    min_text_row = F.min_by("row", text_column("row.text")).alias("row")
    deduplicated = checkpoint(
        rows.join(duplicate_ids, "id", "semi").groupBy("id").agg(min_text_row)
    )
    return rows.join(duplicate_ids, "id", "anti").unionByName(deduplicated)


def _compute_groups(
    rows: DataFrame, threshold: float, width: int, banding: Banding | None
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    banding = banding or Banding.for_threshold(threshold)
    texts = rows.select("id", text_column("row.text").alias("text"))
    permutations = rows.sparkSession.sparkContext.broadcast(banding.permutations())

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_sketches(batch, width, banding, permutations.value)
            for batch in rebatch_by_bytes(batches)
        )

    sketches = checkpoint(texts.mapInArrow(sketch_batches, SKETCH_SCHEMA))
    is_linkable = F.expr("size > 0 AND id IS NOT NULL")
    linkable = sketches.filter(is_linkable)
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("size", "buckets", "parity")
    ]
    nodes = checkpoint(
        linkable.groupBy("digest").agg(F.min("id").alias("node"), *sketch_aggs)
    )
    components = _find_linked_components(nodes, texts, Fraction(str(threshold)), width)

    digest_components = nodes.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component_id"
    )
    linked = salted_join(
        linkable.select("id", "size", "digest"), digest_components, "digest"
    )
    unlinkable = sketches.filter(~is_linkable).selectExpr(
        "id", "size", "id AS component_id"
    )
    return unlinkable.unionByName(linked.drop("digest")).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component_id",
        "id <=> component_id AS kept",
    )


def _find_linked_components(
    nodes: DataFrame, texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a node with a smaller id."""
    members, _ = _unresolved_bucket_members(
        nodes.selectExpr("node", "node AS component", "explode(buckets) AS bucket")
    )
    candidate_nodes = broadcast_if_few(members.select("node").distinct())
    bitmaps = checkpoint(nodes.join(candidate_nodes, "node", "semi").drop("digest"))
    texts = texts.selectExpr("id AS node", "binary(text) AS text")
    texts = checkpoint(texts.join(candidate_nodes, "node", "semi"))

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            _confirm(pairs, texts, threshold, width).union(components)
        )

    components, prev_num_pairs = members.select("node", "component").limit(0), float(
        "inf"
    )
    while True:
        components = merge_components(
            components, _generate_candidates(members, bitmaps, threshold)
        )
        assignments = members.select("bucket", "node").join(components, "node", "left")
        members, (num_members, num_pairs, max_unmerged) = _unresolved_bucket_members(
            assignments.withColumn("component", F.coalesce("component", "node"))
        )
        if not num_members:
            return components
        if num_pairs <= SWEEP_TILE * num_members or 2 * num_pairs > prev_num_pairs:
            break
        prev_num_pairs = num_pairs
    if max_unmerged > CROWD:
        members, _ = _unresolved_bucket_members(
            _prune_large_buckets(members, texts, threshold, width)
        )
    return merge_components(components, _sweep(members, bitmaps, threshold))


def _unresolved_bucket_members(members: DataFrame) -> tuple[DataFrame, tuple]:
    """Return the members of buckets that span multiple components, plus summary statistics.

    Each row gains its bucket's size (`nodes`), largest component (`main`) and number of nodes
    outside that component (`strays`). The statistics are (row count, pairs left, max `strays`).
    """
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("nodes"),
            F.expr("sum(count) - max(count) AS strays"),
            F.max_by("component", "count").alias("main"),
        )
        .filter("strays > 0")
    )
    members = checkpoint(splittable_join(members, broadcast_if_few(buckets), "bucket"))
    stats = members.selectExpr("count(*)", "sum(double(strays))", "max(strays)").first()
    return members, tuple(stats)


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Drop nodes from large buckets if they share too few shingles with the other components there.

    Such texts have a passage in common, but too much unique content to reach the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            hash_sets = shingle_hashes(batch["text"].cast(pa.string()), width)
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, hash_sets)))
            exploded = batch.select(["node", "component"]).take(row_indices)
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(hash_sets).view(np.int64))
            )

    is_large_bucket = F.col("strays") > CROWD
    large_bucket_texts = (
        members.filter(is_large_bucket)
        .select("node", "component")
        .distinct()
        .join(texts, "node")
    )
    schema = "node BIGINT, component BIGINT, shingle BIGINT"
    shingles = checkpoint(large_bucket_texts.mapInArrow(explode_shingles, schema))
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS shared")
    )
    linkable = (
        splittable_join(
            shingles,
            broadcast_if_few(shingle_flags.filter("shared")),
            "shingle",
            "left",
        )
        .groupBy("node")
        .agg(F.expr("count(shared) / count(*) AS share"))
        .filter(F.col("share") >= float(threshold) - _ROUNDING_MARGIN)
    )
    linkable_members = members.filter(is_large_bucket).join(linkable, "node", "semi")
    return (
        members.filter(~is_large_bucket)
        .unionByName(linkable_members)
        .select("bucket", "node", "component")
    )


def _assign_tile(count: str, tile_size: int) -> Column:
    """Hash each node to one of ceil(`count` / `tile_size`) tiles, independently for each bucket."""
    return F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col(count) / tile_size))


def _generate_candidates(
    members: DataFrame, bitmaps: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sample at most two candidate pairs per node. Comparisons grow linearly with bucket size."""

    def sample_one_pair_per_row(batch: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
        pairs = np.hstack([pairs, pairs[::-1]])
        left_ids, right_ids = batch["node"].to_numpy().view(np.uint64)[pairs]
        pairs = pairs[
            :, np.argsort(combine_hashes(combine_hashes(left_ids, 1), right_ids))
        ]
        return pairs[:, np.unique(pairs[0], return_index=True)[1]]

    tile = F.xxhash64("bucket", _assign_tile("nodes", PROPOSAL_TILE)).alias("tile")
    tiles = members.select("node", "component", tile, F.col("node").alias("side"))
    candidates = _compare_within_tiles(
        tiles.join(bitmaps.drop("buckets"), "node"), threshold, sample_one_pair_per_row
    )
    pair_hash = F.xxhash64("node", "other")
    return (
        candidates.groupBy("node")
        .agg(
            F.explode(
                F.array(F.min_by("other", pair_hash), F.max_by("other", pair_hash))
            ).alias("other")
        )
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _sweep(members: DataFrame, bitmaps: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all cross-component candidate pairs.

    Uses a tiled cross join of the nodes outside a bucket's largest component with all its nodes.
    """

    def filter_to_first_shared_bucket(
        batch: pa.RecordBatch, pairs: np.ndarray
    ) -> np.ndarray:
        buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
        row_bands = (buckets == batch["bucket"].to_numpy()[:, None]).argmax(axis=1)
        for band, keys in enumerate(buckets.T):
            pairs = pairs[
                :, (row_bands[pairs[0]] <= band) | (keys[pairs[0]] != keys[pairs[1]])
            ]
        return pairs

    def replicate_to_tiles(
        rows: DataFrame, side: int, count_col: str, other_count_col: str
    ) -> DataFrame:
        other_tiles = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(other_count_col) / SWEEP_TILE) - 1)
        )
        replicated = rows.withColumn(
            count_col, _assign_tile(count_col, SWEEP_TILE)
        ).withColumn(other_count_col, other_tiles)
        tile = F.xxhash64("bucket", "strays", "nodes").alias("tile")
        return replicated.select(
            "node", "component", "bucket", tile, F.lit(side).alias("side")
        )

    unmerged = members.filter("component <> main")
    tiles = replicate_to_tiles(unmerged, 0, "strays", "nodes").union(
        replicate_to_tiles(members, 1, "nodes", "strays")
    )
    return _compare_within_tiles(
        tiles.join(bitmaps, "node"), threshold, filter_to_first_shared_bucket
    ).distinct()


def _compare_within_tiles(
    tiles: DataFrame, threshold: Fraction, select_pairs: Callable
) -> DataFrame:
    """Return each tile's candidate pairs (`node`, `other`), filtered by `select_pairs`."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            pairs = select_pairs(batch, _bitmap_filtered_pairs(batch, threshold))
            yield pa.record_batch(
                [batch["node"].take(row_indices) for row_indices in pairs],
                ["node", "other"],
            )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(compare_batches, "node BIGINT, other BIGINT")


def _bitmap_filtered_pairs(batch: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Return same-tile row pairs that differ in side and component and pass the bitmap filter.

    Each row is compared with the row at offset 1, then 2, and so on, vectorized across all tiles.
    """
    tile, side, component, size = (
        batch[name].to_numpy() for name in ("tile", "side", "component", "size")
    )
    parity = np.frombuffer(
        b"".join(to_object_array(batch["parity"])), np.uint64
    ).reshape(len(batch), -1)
    # At similarity t, the symmetric difference is at most (1 - t) / (1 + t) of the summed sizes.
    max_diff_ratio = float((1 - threshold) / (1 + threshold)) + _ROUNDING_MARGIN
    tile_ends = np.searchsorted(tile, tile, side="right")
    rows = np.arange(len(batch))
    offset = 1
    pairs = [np.zeros((2, 0), np.int64)]
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        a = rows[
            (side[rows] != side[rows + offset])
            & (component[rows] != component[rows + offset])
        ]
        b = a + offset
        hamming = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
        is_candidate = np.maximum(
            hamming, np.abs(size[a] - size[b])
        ) <= max_diff_ratio * (size[a] + size[b])
        pairs.append(np.stack([a[is_candidate], b[is_candidate]]))
        offset += 1
    return np.hstack(pairs)


def _confirm(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity, on unhashed shingles, meets `threshold`."""

    def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        left = shingle_set(text.as_py(), width)
        right = shingle_set(other_text.as_py(), width)
        intersection_size = len(left & right)
        return intersection_size >= threshold * (
            len(left) + len(right) - intersection_size
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["text"], batch["other_text"]), pa.bool_()
            )
            yield batch.select(["node", "other"]).filter(mask)

    with_left_text = splittable_join(pairs, texts, "node")
    with_both_texts = splittable_join(
        with_left_text, texts.toDF("other", "other_text"), "other"
    )
    return with_both_texts.mapInArrow(verify_pairs, "node BIGINT, other BIGINT")
