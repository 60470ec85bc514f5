"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with
probability 0.4. Independent Bernoulli sampling would miss the target by many documents. The pivotal
method (Deville and Tillé, Biometrika 1998) instead pairs two undecided documents and randomly
transfers expected word count between them until one is decided. This preserves each inclusion
probability and the total. Each node of a reduction tree processes a bounded group and passes its
one undecided document to its parent, so a source misses its target by at most half a document, and
a large source is distributed across many tasks.

Pairing with a short document barely changes a long document's probability, so the longest would
usually be left undecided. Once no document of similar size remains, it is therefore paired with all
shorter ones at once.
"""

import bisect
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.llm.batches import rebatch_by_key
from waybook.llm.columns import id_column, literal_array, text_column, extract_words
from waybook.operators.frames import union_by_name
from waybook.operators.joins import MAX_BROADCAST_ROWS, salted_join
from waybook.operators.ordering import add_global_row_number
from waybook.sources.scratch import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

# Approximate number of undecided documents per node of the reduction tree.
FAN_IN = 1024


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (`doc_id`, `text`, `source`) go into the mix.

    `budget` times the total word count is allocated to the sources in proportion to `weights`:
    either a mapping, where missing sources get weight 0, or a sequence that is cycled over the
    sources in code point order, nulls last. Each target is capped at `max_copies` times the source's
    word count, and the excess is redistributed to the other sources by weight.

    Returns one row per input row with `doc_id`, `size` (word count), `source_size`, `target`,
    `taken` (size times copies), `source` and `copies`. The result depends on the data and `seed`,
    not on partitioning or row order.

    Null sources and ids are treated as ordinary values. A null or empty text has no words and gets
    no copies. Rows with the same id, source and text are sampled as one unit. Empty input gives
    empty output.
    """
    plan = _compute_copies(docs, weights, budget, max_copies, seed, fan_in)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated as often as `plan_mix` specifies."""
    plan = _compute_copies(docs, weights, budget, max_copies, seed, FAN_IN).filter(
        "copies > 0"
    )
    key_columns = _row_key_columns()
    keyed_docs = docs.select(
        F.struct(*key_columns).alias("identity"), F.struct("*").alias("row")
    )
    copies = plan.select(
        F.struct("doc_id", "source", "text_hash").alias("identity"), "copies"
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        keyed_docs.join(copies, "identity").select("row", copy_number).select("row.*")
    )


def _row_key_columns() -> list[Column]:
    return [
        id_column("doc_id").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _compute_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per group of duplicates, with its row count and the `copies` of each row."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0 or fan_in < 2:
        raise ValueError(
            "a mix needs weights, no negative amounts and a fan-in of at least 2"
        )
    word_count = F.size(extract_words(text_column("text"))).cast("bigint")
    units = checkpoint(
        docs.select(*_row_key_columns(), word_count.alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("rows"))
        # Wrap the source in an array to get a null-safe join key.
        .withColumns({"source_key": F.array("source"), "words": F.expr("size * rows")})
    )
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("units")
    )
    sources = checkpoint(_with_source_weights(sources, weights))
    num_sources, total_words, max_units = sources.selectExpr(
        "count(*)", "nvl(sum(source_size), 0)", "nvl(max(units), 0)"
    ).first()
    target = _target_word_count(sources, budget * total_words, max_copies)
    targets = sources.select(
        F.array("source").alias("source_key"),
        "source_size",
        "units",
        target.alias("target"),
    )
    if num_sources <= MAX_BROADCAST_ROWS:
        units = units.join(F.broadcast(targets), "source_key")
    else:
        units = salted_join(units, targets, "source_key")
    rate = F.expr("IF(size = 0, 0, target / source_size)")
    units = units.drop("source_key").withColumns(
        {"sure": F.floor(rate), "chance": rate % 1}
    )
    rounded = _round_hierarchically(units, max_units, seed, fan_in)
    # Only the document at each source's root can still be undecided. Round it to nearest.
    return rounded.withColumn("copies", F.expr("sure + bigint(chance >= 0.5)"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "listed STRING, weight DOUBLE"
        )
        joined = sources.join(
            F.broadcast(weights_df), F.expr("source <=> listed"), "left"
        )
        return joined.fillna({"weight": 0.0})
    numbered = add_global_row_number(sources, [F.asc_nulls_last("source")])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(literal_array(weights, "DOUBLE"), weight_index)
    )


def _target_word_count(
    sources: DataFrame, word_budget: float, max_copies: int
) -> Column:
    """Allocate `word_budget` by weighted water-filling, so uncapped sources absorb any excess."""
    cap = F.col("source_size").cast("double") * max_copies
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(F.col("weight") * words_per_weight, cap)
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _round_hierarchically(
    units: DataFrame, max_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Round every `chance` to 0 or 1, leaving at most one undecided per source."""
    is_undecided = F.expr("chance > 0 AND chance < 1")
    unit_hash = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    decided, subtree_size = [], 1
    while subtree_size < max_units:
        subtree_size *= fan_in
        node = F.floor(F.pmod(unit_hash, F.col("units")) / subtree_size)
        draws = {
            name: F.shiftrightunsigned(F.xxhash64(unit_hash, F.lit(salt)), 11) / 2.0**53
            for name, salt in (("coin", subtree_size), ("spare_coin", -subtree_size))
        }
        decided.append(units.filter(~is_undecided))
        undecided = (
            units.filter(is_undecided)
            .withColumns({"node": F.xxhash64("source", node), **draws})
            .repartition("node")
            # Process large documents first, so that the one left undecided tends to be small.
            .sortWithinPartitions("node", F.desc("words"), "doc_id", "text_hash")
        )
        units = checkpoint(
            undecided.mapInArrow(_pivotal_sample, undecided.schema).drop("node", *draws)
        )
    return union_by_name([*decided, units])


def _pivotal_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each node, pair each document in order with the currently undecided one (the pivot)."""
    for batch in rebatch_by_key(batches, "node"):
        nodes, sizes, probs, draws, extra_draws = (
            batch[name].to_numpy().tolist()
            for name in ("node", "words", "chance", "coin", "spare_coin")
        )
        pivot = last_attempt = 0
        for i in range(1, len(batch)):
            if nodes[i] != nodes[pivot]:
                pivot = last_attempt = i
                continue
            # Retry only when the document size halves, to keep the work per node near linear.
            if 2 * sizes[i] < min(sizes[pivot], sizes[last_attempt]):
                last_attempt = i
                remaining = slice(i, bisect.bisect_right(nodes, nodes[i], i))
                if _resolve_undecided(pivot, remaining, sizes, probs, extra_draws[i]):
                    pivot = i
                    continue
            pivot_mass = probs[pivot] * sizes[pivot]
            pair_mass = pivot_mass + probs[i] * sizes[i]
            lower = max(0, pair_mass - sizes[i])
            upper = min(sizes[pivot], pair_mass)
            pivot_wins = draws[i] * (upper - lower) < pivot_mass - lower
            winner, loser = (pivot, i) if pivot_wins else (i, pivot)
            probs[winner] = min(1.0, pair_mass / sizes[winner])
            probs[loser] = max(0.0, (pair_mass - sizes[winner]) / sizes[loser])
            pivot = loser if probs[winner] == 1 else winner
        col_index = batch.schema.get_field_index("chance")
        yield batch.set_column(
            col_index, batch.schema.field(col_index), pa.array(probs, pa.float64())
        )


def _resolve_undecided(
    pivot: int, remaining: slice, sizes: list[int], probs: list[float], draw: float
) -> bool:
    """Round `pivot` to 0 or 1 if the `remaining` documents can jointly offset either outcome.

    Each is adjusted in proportion to its slack, which preserves its probability in expectation.
    Updates `probs` in place and returns whether the pivot is decided.
    """
    pivot_prob = probs[pivot]
    other_probs = np.array(probs[remaining])
    if not 0 < pivot_prob < 1:
        return True
    slack = np.minimum(other_probs / (1 - pivot_prob), (1 - other_probs) / pivot_prob)
    slack_words = slack @ np.array(sizes[remaining], float)
    if slack_words < sizes[pivot]:
        return False
    probs[pivot] = float(draw < pivot_prob)
    delta_words = (probs[pivot] - pivot_prob) * sizes[pivot]
    probs[remaining] = np.clip(
        other_probs - slack * delta_words / slack_words, 0, 1
    ).tolist()
    return True
