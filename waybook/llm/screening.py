"""A fixed-size prefilter that drops texts that cannot contain any item of a large benchmark.

A window of text that matches an item at threshold t contains shingles of that item totaling at
least t of its weight. Items are grouped into size tiers by weight, and a hash table flags the
shingles of each tier. A text passes if, for some tier, a window as wide as the maximum span of its
longest item has enough flagged weight to match its lowest-weight item. Hash collisions only add
false positives, so no leak is missed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybook.llm.batches import lengths_to_offsets, rebatch_by_bytes
from waybook.sources.scratch import checkpoint

# The broadcast table has one byte per slot, with one bit per size tier.
NUM_SLOTS = 1 << 25

# The minimum item weight of each size tier after the first.
SIZE_TIER_BOUNDS = (64, 128, 256, 512, 768, 1024, 2048)

_ROUNDING_MARGIN = 1e-9


class Shingles(NamedTuple):
    """Shingle hashes and weights in text order. The shingles of text i start at `offsets[i]`."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        return self.keys.view(np.int64) & (NUM_SLOTS - 1)


Shingler = Callable[[pa.Array], Shingles]


def filter_candidate_texts(
    texts: DataFrame,
    items: DataFrame,
    shingler: Shingler,
    threshold: float,
    max_span_fn: Callable[[int], int],
) -> DataFrame:
    """Return the rows of `texts` that may contain one of `items`. Both need a non-null `text`.

    A match for an item of n shingles may span up to `max_span_fn(n)` shingles of a text.
    """
    tiered_items = checkpoint(_assign_size_tiers(items, shingler))
    tier_limits = (
        tiered_items.groupBy("grade")
        .agg(F.max(F.size("slots")), F.min("weight"))
        .collect()
    )
    tier_limits = [
        (1 << tier, max_span_fn(span), weight * threshold)
        for tier, span, weight in tier_limits
    ]
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        _build_slot_table(tiered_items)
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles = shingler(batch["text"])
            is_candidate = np.zeros(len(batch), bool)
            tier_masks = broadcast_table.value.take(shingles.slots)
            for bit, span, min_weight in tier_limits:
                is_candidate[
                    _texts_meeting_threshold(
                        shingles, np.flatnonzero(tier_masks & bit), span, min_weight
                    )
                ] = True
            yield batch.filter(is_candidate)

    candidates = checkpoint(texts.mapInArrow(filter_batches, texts.schema))
    broadcast_table.unpersist()
    return candidates


def _assign_size_tiers(items: DataFrame, shingler: Shingler) -> DataFrame:
    """Return each item's `weight` over distinct shingles, size tier (`grade`) and hash `slots`."""

    def assign_tiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles = shingler(batch["text"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(shingles.offsets))
            _, unique_indices = np.unique(
                [row_indices, shingles.keys.view(np.int64)], axis=1, return_index=True
            )
            weights = np.bincount(
                row_indices[unique_indices],
                shingles.weights[unique_indices],
                len(batch),
            )
            offsets = pa.array(shingles.offsets, pa.int32())
            columns = {
                "weight": weights.astype(np.int64),
                "grade": np.searchsorted(SIZE_TIER_BOUNDS, weights, side="right"),
                "slots": pa.ListArray.from_arrays(offsets, shingles.slots),
            }
            yield pa.record_batch(columns).filter(weights > 0)

    return items.mapInArrow(
        assign_tiers, "weight BIGINT, grade BIGINT, slots ARRAY<BIGINT>"
    )


def _build_slot_table(tiered_items: DataFrame) -> np.ndarray:
    """Build the slot table, aggregating 8-slot cells on executors so `NUM_SLOTS` bounds its size."""
    cells = (
        tiered_items.select("grade", F.explode("slots").alias("slot"))
        .groupBy(F.expr("int(slot DIV 8) AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + grade))) AS bits"))
        .toArrow()
    )
    table = np.zeros(NUM_SLOTS // 8, "<i8")
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def _texts_meeting_threshold(
    shingles: Shingles, hits: np.ndarray, span: int, min_weight: float
) -> np.ndarray:
    """Return indices of texts where the `hits` in a `span`-shingle window reach `min_weight`."""
    row_indices = np.searchsorted(shingles.offsets, hits, side="right") - 1
    window_ends = np.searchsorted(
        hits, np.minimum(hits + span, shingles.offsets[row_indices + 1])
    )
    cum_weights = lengths_to_offsets(shingles.weights[hits])
    return row_indices[
        cum_weights[window_ends] - cum_weights[:-1]
        >= min_weight * (1 - _ROUNDING_MARGIN)
    ]
