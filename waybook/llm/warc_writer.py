"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
import itertools
import os
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybook.llm.batches import rebatch_by_bytes
from waybook.llm.binary_files import creating, resolve_new_folder
from waybook.llm.columns import id_column, text_column
from waybook.operators.joins import salted_join
from waybook.sources.scratch import checkpoint

FILE_BYTES = 1 << 30

# Below this size, a payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100

# The profile that the WARC standard defines for revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    folder: str | os.PathLike,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

    The payload is the UTF-8 encoded html. Among identical payloads of at least `min_revisit_bytes`,
    the page with the smallest id is written as a response and the rest as revisits. The extension
    fields `Page-ID` and `Refers-To-Page-ID` store the ids. Records are dated `captured_at`, which
    defaults to now. The `_manifest` table is written last and lists each file's record count.

    Null html becomes an empty payload and a null url becomes about:blank; characters not allowed in
    a URI are percent-encoded. A page with a null id has no `Page-ID` and is never referenced. Rows
    that tie for the smallest id are all responses. Empty input produces a folder with no archives.
    """
    folder = resolve_new_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        id_column("page_id").alias("page_id"),
        text_column("url").alias("url"),
        text_column("html").cast("binary").alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    digests = checkpoint(
        hashed_pages.select("page_id", "digest", F.length("text").alias("size"))
    )
    originals = (
        digests.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        members = (
            _build_gzip_member(page, date)
            for batch in rebatch_by_bytes(batches)
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            file_name = f"part-{partition_id:06d}-{file_index:04d}.warc.gz"
            record_count = 0
            with creating(f"{folder}/{file_name}") as file:
                for member in itertools.chain([first_member], members):
                    file.write(member)
                    record_count += 1
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    (
        salted_join(hashed_pages, originals, "digest", "left", left_like=digests)
        .sortWithinPartitions("page_id", "digest", "url")
        .mapInArrow(write_files, "file STRING, records BIGINT")
        .write.parquet(f"{folder}/_manifest")
    )


def _build_gzip_member(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record in its own gzip member."""
    is_revisit = page["original"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["text"]),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["text"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["digest"], date)
        headers["Refers-To-Page-ID"] = page["original"]
    return gzip.compress(
        _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n",
        compresslevel=6,
        mtime=0,
    )


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"
