"""Tree aggregation of one fixed-size array per partition, used for data-parallel training."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Aggregates a partition's batches into an array and the number of examples it represents.
PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, int]]

BLOCK_VALUES = 1 << 14

# Maximum number of partial results that a reducer merges per block at each level of the tree.
FAN_IN = 512

_SCHEMA = "block BIGINT, sender BIGINT, examples BIGINT, dtype STRING, values BINARY"


def sum_over_partitions(
    rows: DataFrame, aggregator: PartitionAggregator, shape: tuple
) -> np.ndarray:
    """Apply `aggregator` to each partition of `rows` and sum the resulting arrays."""
    return _reduce(rows, aggregator, shape, average=False)


def mean_over_partitions(
    rows: DataFrame,
    aggregator: PartitionAggregator,
    shape: tuple,
    dtype: type = np.float64,
) -> np.ndarray:
    """Return the example-weighted mean of the partition arrays as `dtype`, or zeros if empty."""
    return _reduce(rows, aggregator, shape, average=True, dtype=dtype)


def _reduce(
    rows: DataFrame,
    aggregator: PartitionAggregator,
    shape: tuple,
    average: bool,
    dtype: type = np.float64,
) -> np.ndarray:
    """Reduce block by block on the executors, so the driver collects only the final array."""

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        array, num_examples = (
            aggregator(itertools.chain([first], batches)) if first else (None, 0)
        )
        if num_examples:
            blocks = np.split(
                array.ravel(), range(BLOCK_VALUES, array.size, BLOCK_VALUES)
            )
            for block_id, values in enumerate(blocks):
                yield _make_block_batch(
                    (block_id, TaskContext.get().partitionId()), num_examples, values
                )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, tuple] = {}
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            key = row["block"], row["sender"]
            values = np.frombuffer(row["values"], row["dtype"]).astype(np.float64)
            total, num_examples = totals.get(key, (0.0, 0))
            weight = row["examples"] if average else 1
            totals[key] = total + values * weight, num_examples + row["examples"]
        for key, (total, num_examples) in totals.items():
            yield _make_block_batch(
                key,
                num_examples,
                (total / num_examples if average else total).astype(dtype),
            )

    partials_df = rows.mapInArrow(emit_blocks, _SCHEMA)
    num_partials = rows.rdd.getNumPartitions()
    while num_partials > 1:
        grouped_df = partials_df.withColumn("sender", F.expr(f"sender DIV {FAN_IN}"))
        partials_df = grouped_df.repartition("block", "sender").mapInArrow(
            merge_blocks, _SCHEMA
        )
        num_partials = -(-num_partials // FAN_IN)
    result = np.zeros(shape, dtype)
    for row in partials_df.collect():
        values = np.frombuffer(row["values"], row["dtype"])
        result.reshape(-1)[row["block"] * BLOCK_VALUES :][: len(values)] = values
    return result


def _make_block_batch(
    key: tuple[int, int], num_examples: int, values: np.ndarray
) -> pa.RecordBatch:
    fields = [*key, num_examples, values.dtype.str, values.tobytes()]
    names = ["block", "sender", "examples", "dtype", "values"]
    return pa.record_batch([[field] for field in fields], names)
