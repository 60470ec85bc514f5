"""Helpers for small files on Spark's configured file system. None of them delete files."""

import json
import uuid

from pyspark.sql import SparkSession

from waybook.errors import StorageError


def get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that is independent of the working directory."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    entries = file_system.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite the small file at `path` with `text`. Readers never see a partial write."""
    file_system, hadoop_path = get_filesystem_and_path(spark, qualify_path(spark, path))
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = _write_temp_file(file_system, hadoop_path.getParent(), text)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def _write_temp_file(file_system, folder, text: str):
    temp_path = folder.suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


class Journal:
    """A small, versioned JSON record, stored in a folder as one numbered file per commit.

    `record` is the latest version at the time the journal was opened, or None if it was empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._file_system, self._folder = get_filesystem_and_path(spark, path)
        self._number = self._find_newest()
        self.record: dict | None = self._read() if self._number else None

    def write(self, record: dict) -> None:
        """Commit `record`, failing if another writer has committed since the journal was opened.

        Simultaneous commits are only detected where rename is atomic and never overwrites, as on
        HDFS. On local disks and object stores both may succeed and one record may be lost, so the
        scheduler must enforce a single writer per table.
        """
        temp_path = _write_temp_file(
            self._file_system, self._folder, json.dumps(record, indent=1)
        )
        target = self._file(self._number + 1)
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise StorageError(
                f"{self._path} was changed by another writer; run the job again"
            )
        self._number += 1
        self.record = record

    def _file(self, version: int):
        return self._folder.suffix(f"/{version:010d}.json")

    def _read(self) -> dict:
        stream = self._file_system.open(self._file(self._number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _find_newest(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        low, high = 0, 1
        while self._file_system.exists(self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._file_system.exists(self._file(mid)):
                low = mid
            else:
                high = mid
        return low
