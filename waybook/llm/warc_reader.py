"""A splittable reader for web archives (.warc.gz) with one gzip member per record.

Each task is assigned a byte range. It scans for the gzip magic bytes and validates each candidate
by decoding it. From the first valid member, it reads every record that starts in its range, even if
the last one extends past it. Many tasks can therefore read one large archive without an index, and
each record is read exactly once.
"""

import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from waybook.llm.batches import CHUNK_BYTES
from waybook.llm.binary_files import open_file
from waybook.operators.frames import repartition_for_parallelism

SPLIT_BYTES = 32 << 20

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# The `record_type` of the placeholder row for an unreadable byte range.
DAMAGED_RECORD_TYPE = "damaged"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 65_535


def read_warc(
    spark: SparkSession,
    path: str | os.PathLike,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read the .warc.gz files at `path` (file, folder or glob), one `RECORD_SCHEMA` row per record.

    Header names are lowercased, and the values of repeated headers are joined with commas. If the
    record contains an HTTP message, `payload` is its raw body; otherwise it is the entire block and
    `http_headers` is empty. Empty files and folders produce no rows. A corrupt or truncated archive
    fails the job, reporting the file and offset, rather than silently losing records.

    With `salvage`, reading resumes after corrupt data. Each skipped byte range produces one
    `DAMAGED_RECORD_TYPE` row with a null payload and the headers `error` and `skipped-bytes`.
    Corrupt regions within 64 kB of each other are skipped as one range, including the records
    between them.
    """
    files = spark.read.load(os.fspath(path), "binaryFile", pathGlobFilter="*.warc.gz")
    splits = files.where("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes:d})) AS start"
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row, size in _read_range(
                split["path"], split["start"], split_bytes, salvage
            ):
                buffered_rows.append(row)
                buffered_bytes += size
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, RECORD_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, RECORD_SCHEMA)

    return repartition_for_parallelism(splits).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_range(
    uri: str, start: int, length: int, salvage: bool
) -> Iterator[tuple[dict, int]]:
    """Yield each record that starts in the byte range, with its estimated size in memory.

    The next task cannot distinguish records just before corrupt data from nested records, so this
    task keeps reading up to the next task's first record.
    """
    with open_file(uri) as file:
        reader = _GzipMemberReader(file)
        end = min(start + length, reader.size)
        offset = reader.first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end or not reader.starts_chain(offset):
            try:
                headers, block, next_offset = reader.record_at(offset)
                row = _build_row(uri, offset, headers, block)
            except ValueError as error:
                if not salvage:
                    raise ValueError(f"{uri} is damaged: {error}") from error
                next_offset = (
                    reader.first_member(offset + 1, reader.size) or reader.size
                )
                headers = {
                    "error": str(error),
                    "skipped-bytes": str(next_offset - offset),
                }
                row = {
                    "file": uri,
                    "offset": offset,
                    "record_type": DAMAGED_RECORD_TYPE,
                    "headers": headers,
                }
            yield row, len(row.get("payload", b"")) + 200 * len(headers)
            offset = next_offset


def _build_row(uri: str, offset: int, headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = _split_message(block) if is_http else ({}, block)
    record_type = headers.get("warc-type")
    target_uri = headers.get("warc-target-uri")
    return dict(
        zip(
            RECORD_SCHEMA.names,
            (uri, offset, record_type, target_uri, headers, http_headers, payload),
        )
    )


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and body, skipping the start line."""
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace"))
    fields: dict[str, str] = {}
    for line in unfolded.rstrip().split("\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields, b"".join(body)


class _GzipMemberReader:
    """Buffered reader for the gzip members of one file."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._buffer, self._buffer_start = b"", 0

    def first_member(self, start: int, end: int) -> int | None:
        """Return the offset of the first record that starts in [`start`, `end`), or None."""
        for window_start in range(start, end, _CHUNK_BYTES):
            window = self._read(
                window_start,
                min(_CHUNK_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            for candidate in re.finditer(_GZIP_MAGIC, window):
                if self.starts_chain(window_start + candidate.start()):
                    return window_start + candidate.start()
        return None

    def starts_chain(self, offset: int) -> bool:
        """Return whether `offset` starts a run of consecutive records that cannot be nested.

        A payload that is itself an archive may be stored uncompressed, exposing valid gzip members.
        However, deflate splits it after `_MAX_STORED_BYTES`, and it never extends to end of file.
        """
        limit = min(offset + _MAX_STORED_BYTES + 1, self.size)
        try:
            while offset < limit:
                offset = self.record_at(offset)[2]
        except ValueError:
            return False
        return True

    def record_at(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Read the record at `offset` and return its headers, its block and the next offset.

        Decompression is bounded by the declared content length, so a file compressed as a single
        gzip member is rejected without being loaded into memory.
        """
        chunks, head = self._inflate(offset), bytearray()
        for chunk, next_offset in chunks:
            search_start = max(0, len(head) - 3)
            head += chunk
            if not _WARC_VERSION_PREFIX.startswith(head[: len(_WARC_VERSION_PREFIX)]):
                raise ValueError(f"no whole record at byte {offset}")
            if _BLANK_LINE.search(head, search_start):
                break
        headers, rest = _split_message(bytes(head))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} states no length")
        length = int(headers["content-length"])
        block = bytearray(rest)
        for chunk, next_offset in chunks:
            block += chunk
            if block[length:].strip():
                break
            del block[length:]
        if len(block) < length or block[length:].strip():
            raise ValueError(
                f"the member at byte {offset} does not hold exactly one record"
            )
        return headers, bytes(block[:length]), next_offset

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress the member at `offset`, yielding each chunk with the file offset reached."""
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        position = offset
        while not inflater.eof:
            compressed = self._read(position, _CHUNK_BYTES)
            if not compressed:
                raise ValueError(f"no whole record at byte {offset}")
            try:
                chunk = inflater.decompress(compressed)
            except zlib.error as error:
                raise ValueError(f"no valid gzip member at byte {offset}") from error
            position += len(compressed)
            yield chunk, position - len(inflater.unused_data)

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        buffer_offset = offset - self._buffer_start
        if count > 0 and not 0 <= buffer_offset <= len(self._buffer) - count:
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self.size - offset), offset
            )
            self._buffer_start, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + count]
