"""A merge-on-read table that supports upserts and deletes by key without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.operators.frames import size_in_bytes, union_by_name
from waybook.operators.joins import narrowed_for_join, salted_join
from waybook.sources.stored import StoredTable

MAX_WRITES = 32


class RevisionedTable:
    """A table that exposes only the rows of the latest revision of each `key`.

    A revision is stored as the key's new rows plus a marker row. With no new rows, the marker acts
    as a tombstone, so a late-arriving older revision cannot restore the key.
    Revisions are appended as deltas and compacted after `MAX_WRITES` writes. Compaction includes
    the base data once the deltas are at least as large as it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.stored = StoredTable(spark, path)
        self.key = key

    def start_with(self, rows: DataFrame, **marks) -> None:
        """Write the base rows, which any revision supersedes. No-op if the table already exists."""
        if not self.stored.exists:
            defaults = {
                "revision": F.lit(None).cast("bigint"),
                "is_marker": F.lit(False),
            }
            self.stored.replace(rows.withColumns(defaults), **marks)

    def read(self) -> DataFrame:
        current = self._current(self.stored.folders())
        return current.filter("NOT is_marker").drop("revision", "is_marker")

    def unseen(self, revisions: DataFrame) -> DataFrame:
        """Filter `revisions` (one per key) to those newer than the stored revision."""
        markers = self.stored.read().filter("is_marker")
        markers = narrowed_for_join(markers, revisions.select(self.key))
        seen = markers.selectExpr(
            f"{self.key} AS seen_key", "revision AS seen_revision"
        )
        is_stale = F.expr(f"{self.key} = seen_key AND revision <= seen_revision")
        return revisions.join(seen, is_stale, "anti")

    def revise(self, revisions: DataFrame, rows: DataFrame, **marks) -> None:
        """Replace the rows of each key in `revisions` with its `rows`, deleting keys with none.

        `revisions` must have one unseen revision per key, and `rows` must use the same revision.
        """
        markers = revisions.select(self.key, "revision", F.lit(True).alias("is_marker"))
        columns = self.stored.read().columns
        delta = union_by_name(
            [rows.withColumn("is_marker", F.lit(False)), markers]
        ).select(columns)
        folders = self.stored.folders()
        if len(folders) < MAX_WRITES:
            self.stored.replace(delta, keeping=len(folders), **marks)
            return
        base_size, delta_size = (
            size_in_bytes(self.stored.read(group))
            for group in (folders[:1], folders[1:])
        )
        num_retained = int(delta_size < base_size)
        existing = self._current(folders[num_retained:])
        existing = salted_join(existing, markers.select(self.key), self.key, "anti")
        self.stored.replace(delta.unionByName(existing), keeping=num_retained, **marks)

    def _current(self, folders: list[str]) -> DataFrame:
        """Return each key's latest revision in `folders`. A folder holds at most one per key."""
        if len(folders) < 2:
            return self.stored.read(folders)
        base = self.stored.read(folders[:1])
        deltas = self.stored.read(folders[1:])
        markers = deltas.filter("is_marker")
        latest_revisions = markers.groupBy(self.key).agg(
            F.max("revision").alias("revision")
        )
        if len(folders) > 2:
            deltas = salted_join(
                deltas, latest_revisions, [self.key, "revision"], "semi"
            )
        unchanged = salted_join(
            base, latest_revisions.select(self.key), self.key, "anti"
        )
        return unchanged.unionByName(deltas).select(base.columns)
