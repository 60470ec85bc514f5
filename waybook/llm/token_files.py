"""Store a corpus as compressed token ids, in files whose blocks can be decoded in parallel.

    <folder>/manifest/                 Parquet: `file`, `first_token` and `tokens` for each file
    <folder>/part-<task>-<n>.rans      magic bytes, header size, header, blocks

Each file header is a compressed NumPy archive with its own checksums. It contains the frequency
table shared by all blocks in the file, computed over all their tokens; one checkpoint per block,
with its token offset, byte range and CRC-32; and the id and length of each document.
"""

import io
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.llm.batches import lengths_to_offsets, rebatch_by_bytes
from waybook.llm.binary_files import creating, resolve_new_folder, open_file
from waybook.llm.columns import id_column, literal_array, text_column
from waybook.llm.rans import RansCoder, scaled_frequencies
from waybook.llm.tokenizing import Encoder, broadcast_tokenizer
from waybook.operators.frames import repartition_for_parallelism
from waybook.sources.files import qualify_path
from waybook.sources.scratch import checkpoint

FILE_TOKENS = 1 << 23
BLOCK_TOKENS = 1 << 19
SPLIT_TOKENS = 1 << 22

_MAGIC = b"TOKRANS1"
_PREAMBLE_FORMAT = "<8sQ"
_CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_token", "<i8"),
        ("tokens", "<i8"),
        ("offset", "<i8"),
        ("size", "<i8"),
        ("crc", "<u4"),
    ]
)


def write_tokens(
    docs: DataFrame,
    folder: str | os.PathLike,
    tokenizer_file: str | os.PathLike,
    eos_token_id: int,
    by_word: bool = False,
    file_tokens: int = FILE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each `text` and write the token ids to a new folder in ascending `doc_id` order.

    Every document ends with `eos_token_id`. Each task buffers one file at a time, about
    `file_tokens` tokens. See `broadcast_tokenizer` for `by_word`. The manifest is written last, so
    its presence marks the output as complete.

    Null or empty text produces only `eos_token_id`. Null ids sort first, ties are broken by text,
    and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = resolve_new_folder(spark, folder)
    get_encoder = broadcast_tokenizer(spark, tokenizer_file, by_word)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_index, chunks in enumerate(
            _group_into_files(batches, get_encoder(), eos_token_id, file_tokens)
        ):
            file_name = f"part-{partition_id:06d}-{file_index:04d}.rans"
            token_count = _write_file(f"{folder}/{file_name}", chunks, block_tokens)
            entry = {
                "file": file_name,
                "task": partition_id,
                "before": token_offset,
                "tokens": token_count,
            }
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += token_count

    files = checkpoint(
        docs.select(
            id_column("doc_id").alias("doc_id"), text_column("text").alias("text")
        )
        # The text prefix lets a skewed id span several partitions while preserving the sort order.
        .repartitionByRange("doc_id", F.left("text", F.lit(64)))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_files, "file STRING, task BIGINT, before BIGINT, tokens BIGINT"
        )
    )
    task_totals = dict(files.groupBy("task").sum("tokens").collect())
    task_offsets = lengths_to_offsets(
        [task_totals.get(task, 0) for task in range(max(task_totals, default=0))]
    )
    task_offset = F.get(
        literal_array(task_offsets.tolist(), "BIGINT"), F.col("task").cast("int")
    )
    manifest = files.select(
        "file", (task_offset + F.col("before")).alias("first_token"), "tokens"
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession,
    folder: str | os.PathLike,
    packed: bool = False,
    split_tokens: int = SPLIT_TOKENS,
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or little-endian uint32 bytes if `packed` is set. Files are read in splits
    of `split_tokens` tokens, and each split returns the documents that start in it. A corrupt file
    fails the job.
    """
    folder = qualify_path(spark, os.fspath(folder))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            token_range = (split["split_start"], split["split_start"] + split_tokens)
            with open_file(f"{folder}/{split['file']}") as file:
                yield from _read_split(file, token_range, split["first_token"], packed)

    splits = spark.read.parquet(f"{folder}/manifest").selectExpr(
        "file",
        "first_token",
        f"explode(sequence(0L, tokens - 1, {split_tokens:d})) AS split_start",
    )
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    return repartition_for_parallelism(splits).mapInArrow(read_splits, schema)


def _group_into_files(
    batches: Iterator[pa.RecordBatch],
    encode: Encoder,
    eos_token_id: int,
    file_tokens: int,
) -> Iterator[list[tuple]]:
    """Tokenize the batches and yield a list of (doc ids, lengths, tokens) chunks per output file."""
    chunks, buffered_tokens = [], 0
    for batch in rebatch_by_bytes(batches, max(1, file_tokens // 2)):
        ids = encode(batch["text"])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_token_id)
        tokens = tokens.astype(np.min_scalar_type(tokens.max()))
        # Copy the doc ids, since a view would keep the entire batch of texts in memory.
        chunks.append(
            (pa.concat_arrays([batch["doc_id"]]), np.diff(offsets) + 1, tokens)
        )
        buffered_tokens += len(tokens)
        if buffered_tokens >= file_tokens:
            yield chunks
            chunks, buffered_tokens = [], 0
    if chunks:
        yield chunks


def _write_file(uri: str, chunks: list[tuple], block_tokens: int) -> int:
    doc_ids, lengths, tokens = zip(*chunks)
    doc_ids, tokens = pa.concat_arrays(doc_ids), np.concatenate(tokens)
    block_starts = range(0, len(tokens), block_tokens)
    raw_blocks = [tokens[start : start + block_tokens] for start in block_starts]
    symbol_count = int(tokens.max()) + 1
    frequencies = scaled_frequencies(
        sum(np.bincount(ids, minlength=symbol_count) for ids in raw_blocks)
    )
    blocks = list(map(RansCoder(frequencies).encode, raw_blocks))
    sizes = list(map(len, blocks))
    checkpoints = zip(
        block_starts,
        map(len, raw_blocks),
        lengths_to_offsets(sizes),
        sizes,
        map(zlib.crc32, blocks),
    )
    header = io.BytesIO()
    np.savez_compressed(
        header,
        frequencies=frequencies.astype("<i4"),
        checkpoints=np.array(list(checkpoints), _CHECKPOINT_DTYPE),
        doc_ids=doc_ids.fill_null(0).to_numpy(),
        null_ids=doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths=np.concatenate(lengths),
    )
    with creating(uri) as file:
        file.writelines(
            [
                struct.pack(_PREAMBLE_FORMAT, _MAGIC, header.tell()),
                header.getvalue(),
                *blocks,
            ]
        )
    return len(tokens)


def _read_split(
    file: pa.NativeFile, token_range: tuple[int, int], first_token: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that start within `token_range`, which is relative to the file."""
    magic, header_size = struct.unpack(
        _PREAMBLE_FORMAT, file.read(struct.calcsize(_PREAMBLE_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("this is not a token file")
    header = np.load(io.BytesIO(file.read(header_size)))
    all_starts = lengths_to_offsets(header["lengths"])
    start_doc, end_doc = np.searchsorted(all_starts[:-1], token_range)
    if start_doc == end_doc:
        return
    starts = all_starts[start_doc : end_doc + 1]
    tokens = _decode(file, header, file.tell(), starts[0], starts[-1])
    offsets = (starts - starts[0]).astype(np.int32)
    if packed:
        buffers = map(pa.py_buffer, (4 * offsets, tokens.astype("<u4")))
        ids = pa.Array.from_buffers(pa.binary(), end_doc - start_doc, [None, *buffers])
    else:
        ids = pa.ListArray.from_arrays(offsets, tokens.astype(np.int32))
    doc_ids = pa.array(
        header["doc_ids"][start_doc:end_doc], mask=header["null_ids"][start_doc:end_doc]
    )
    columns = [doc_ids, first_token + starts[:-1], np.diff(starts), ids]
    yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _decode(
    file: pa.NativeFile, header, blocks_offset: int, start: int, end: int
) -> np.ndarray:
    """Decode the file's tokens in [`start`, `end`), starting from the preceding checkpoint."""
    coder = RansCoder(header["frequencies"])
    checkpoints = header["checkpoints"]
    block_starts = checkpoints["first_token"]
    decoded = []
    for entry in checkpoints[
        (block_starts < end) & (block_starts + checkpoints["tokens"] > start)
    ]:
        block_start, token_count, offset, size, crc = entry.item()
        block = file.read_at(size, blocks_offset + offset)
        if zlib.crc32(block) != crc:
            raise ValueError(
                f"the block at token {block_start} of a token file fails its checksum"
            )
        decoded.append(
            coder.decode(block, token_count)[
                max(0, start - block_start) : end - block_start
            ]
        )
    return np.concatenate(decoded)
