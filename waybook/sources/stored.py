"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old rows before the new ones are complete, and its append mode
duplicates rows when a step is retried. Each write therefore goes to its own folder and becomes
visible only once it is committed to the table's journal:

    <table>/data/<id>/              the immutable data files of one write
    <table>/journal/<number>.json   the table's data folders; the latest entry is current
"""

import itertools
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybook.errors import StorageError
from waybook.operators.frames import union_by_name
from waybook.sources.files import Journal, write_text_atomically, list_subfolders

# Tiered compaction: this many appends merge into one folder, this many of those into one, etc.
MERGE_WIDTH = 8

CURRENT_FILES_MANIFEST = "current_files.txt"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the write and read options needed to round-trip data."""

    name: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)


PARQUET = FileFormat("parquet")


class StoredTable:
    """A snapshot of the table at `path` when opened, plus the writes made through this instance.

    Each write may include `marks`: commit metadata, such as the last processed batch ID, that is
    stored atomically with the rows and tells a restarted job where to resume. With `sorted_by`,
    each file is sorted by that column, so filters on it can skip most of the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.sorted_by = sorted_by
        self._journal = Journal(spark, f"{path}/journal")

    @property
    def exists(self) -> bool:
        return self._journal.record is not None

    @property
    def marks(self) -> dict:
        return self._journal.record["marks"] if self.exists else {}

    def folders(self, partition: str | None = None) -> list[str]:
        """Return the current data folders, optionally for one partition ("column=value")."""
        parts = [
            part for part in self._parts if partition in (None, _parse_partition(part))
        ]
        return [f"{self.path}/data/{part}" for part in parts]

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned folders, safe to delete once no job reads or writes."""
        active_write_ids = {part.partition("/")[0] for part in self._parts}
        write_ids = list_subfolders(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in write_ids
            if name not in active_write_ids
        ]

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """Read the current snapshot, or a subset of `folders()`, unaffected by later writes."""
        if not self.exists:
            raise StorageError(f"nothing is stored at {self.path}")
        schema = StructType.fromJson(self._journal.record["schema"])
        folders = self.folders() if folders is None else folders

        def load(paths: list[str], **options: str) -> DataFrame:
            options |= self.file_format.read_options
            df = self.spark.read.load(paths, self.file_format.name, schema, **options)
            return df.select(schema.names)

        if not (self.partitions and folders):
            return load(folders)
        by_base_path = itertools.groupby(
            sorted(folders), lambda folder: folder.rpartition("/")[0]
        )
        return union_by_name(
            load(list(paths), basePath=base) for base, paths in by_base_path
        )

    def replace(self, rows: DataFrame, keeping: int = 0, **marks) -> None:
        """Overwrite the table with `rows`, retaining its first `keeping` folders."""
        self._commit([*self._parts[:keeping], self._write(rows)], rows, marks)

    def append(self, rows: DataFrame, **marks) -> None:
        """Append `rows`, compacting folders in tiers of `MERGE_WIDTH`.

        After n appends, both the folder count and the number of rewrites per row are O(log n).
        """
        appends = carry = (self._journal.record or {}).get("appends", 0) + 1
        num_retained = len(self._parts)
        while carry % MERGE_WIDTH == 0:
            carry = carry // MERGE_WIDTH
            num_retained = num_retained - (MERGE_WIDTH - 1)
        if num_retained < len(self._parts):
            rows = rows.unionByName(self.read(self.folders()[num_retained:]))
        self._commit(
            [*self._parts[:num_retained], self._write(rows)], rows, marks, appends
        )

    def replace_partitions(
        self, rows: DataFrame, column: str, only: str | None = None
    ) -> None:
        """Write `rows` partitioned by `column`, overwriting all partitions or just `only`."""
        write_id = self._write(rows, column)
        partition_names = list_subfolders(self.spark, f"{self.path}/data/{write_id}")
        new_parts = [f"{write_id}/{name}" for name in partition_names]
        if only is not None and any(
            _parse_partition(part) != only for part in new_parts
        ):
            raise StorageError(
                f"the rows that should replace {only} reach other partitions"
            )
        retained = [
            part for part in self._parts if only not in (None, _parse_partition(part))
        ]
        self._commit(retained + new_parts, rows, {})

    @property
    def partitions(self) -> list[str]:
        return sorted({_parse_partition(part) for part in self._parts} - {""})

    @property
    def _parts(self) -> list[str]:
        return self._journal.record["folders"] if self.exists else []

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        write_id = f"w{uuid.uuid4().hex}"
        if self.sorted_by:
            rows = rows.sortWithinPartitions(self.sorted_by)
        writer = rows.write.format(self.file_format.name).partitionBy(*partition_by)
        writer.options(**self.file_format.write_options).save(
            f"{self.path}/data/{write_id}"
        )
        return write_id

    def _commit(
        self, parts: list[str], rows: DataFrame, marks: dict, appends: int = 0
    ) -> None:
        record = {"folders": parts, "appends": appends, "marks": self.marks | marks}
        self._journal.write(record | {"schema": rows.schema.jsonValue()})


class ExportTable(StoredTable):
    """A stored table with a manifest for consumers that do not use this library.

    The manifest, `<table>/current_files.txt`, has one glob pattern per current folder, relative to
    the manifest itself. Together, the patterns match exactly the current data files.
    """

    def _commit(
        self, parts: list[str], rows: DataFrame, marks: dict, appends: int = 0
    ) -> None:
        super()._commit(parts, rows, marks, appends)
        lines = [f"data/{part}/*.{self.file_format.name}\n" for part in parts]
        write_text_atomically(
            self.spark, f"{self.path}/{CURRENT_FILES_MANIFEST}", "".join(lines)
        )


def _parse_partition(part: str) -> str:
    return part.partition("/")[2]
