from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_multiset, make_df
from waybook import Database, quality, reports, streaming, views
from waybook.errors import MissingColumnError, MissingTableError, StorageError
from waybook.sources import revised, stored
from waybook.sources.files import Journal
from waybook.sources.revised import RevisionedTable
from waybook.sources.scratch import resolve_output_path, get_shared_folder
from waybook.sources.stored import StoredTable
from waybook.sources.tables import SCHEMAS


@pytest.fixture
def frames(spark, odd):
    return {table: spark.read.parquet(f"{odd}/{table}.parquet") for table in SCHEMAS}


@pytest.mark.parametrize(
    "job",
    [views.shipment_listing, views.shipment_view_script, quality.source_column_profile],
)
def test_missing_column_error_names_table_and_column(spark, frames, job):
    frames["sales_orders"] = frames["sales_orders"].drop("cost")
    with pytest.raises(MissingColumnError, match="sales_orders has no column cost"):
        job(spark, frames)


def test_missing_table_error_names_table(spark, tmp_path):
    for source in (tmp_path, Database("default"), {}):
        with pytest.raises(MissingTableError, match="sales_orders"):
            reports.high_cost_orders(spark, source)


def test_stream_raises_on_missing_column_instead_of_reading_nulls(
    spark, frames, tmp_path
):
    for table in ("sales_orders", "shipments"):
        frames[table].drop("address").write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(MissingColumnError, match="shipments has no column address"):
        streaming.stream_orders_shipments_join(spark, tmp_path)


def test_default_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first = resolve_output_path(spark, None, "job")
    second = resolve_output_path(spark, None, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reopened_journal_loads_latest_record(spark, tmp_path):
    for i in range(9):
        journal = Journal(spark, str(tmp_path))
        assert journal.record == ({"é": i - 1} if i else None)
        journal.write({"é": i})


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('stop'), id) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df, done=True)
    reopened = StoredTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), spark.range(5))
    assert reopened.marks == {}
    assert not set(reopened.unused_folders()) & set(reopened.folders())


def test_readers_keep_snapshot_after_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    table.replace(spark.range(2))
    assert (snapshot_df.count(), table.read().count()) == (5, 2)
    assert table.unused_folders() == snapshot_folders


def test_appends_are_compacted_to_limit_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_WIDTH", 3)
    folder_counts = []
    for i in range(10):
        table = StoredTable(spark, str(tmp_path), sorted_by="id")
        table.append(spark.range(i, i + 1, numPartitions=1))
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(table.read(), spark.range(10))


def test_rejects_conflicting_concurrent_write(spark, tmp_path):
    writer_a = StoredTable(spark, str(tmp_path))
    writer_b = StoredTable(spark, str(tmp_path))
    writer_a.append(spark.range(1))
    with pytest.raises(StorageError):
        writer_b.append(spark.range(2))
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize("untouched_rows", [0, 5000])
def test_reads_latest_revision_before_and_after_compaction(
    spark, tmp_path, monkeypatch, untouched_rows
):
    monkeypatch.setattr(revised, "MAX_WRITES", 3)
    table = RevisionedTable(spark, str(tmp_path), "key")
    initial_rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
    initial_rows += [(-n, "") for n in range(untouched_rows)]
    table.start_with(
        make_df(spark, initial_rows, "key BIGINT, value STRING").coalesce(1)
    )
    (initial_folder,) = table.stored.folders()

    def apply_revision(key, revision, *values):
        unseen_df = table.unseen(
            make_df(spark, [(key, revision)], "key BIGINT, revision BIGINT")
        )
        df = unseen_df.withColumn(
            "value", F.explode(F.lit(list(values)).cast("array<string>"))
        )
        table.revise(unseen_df, df)
        assert len(table.stored.folders()) <= 3
        return "".join(
            sorted(value for _, value in to_multiset(table.read()).elements())
        )

    assert apply_revision(1, 5, "x", "x", "y") == "bcdxxy"
    assert apply_revision(1, 6) == "bcd"
    assert apply_revision(2, 1, "z") == "cdz"
    assert apply_revision(1, 4, "stale") == "cdz"
    assert apply_revision(2, 1, "z") == "cdz"
    assert apply_revision(1, 7, "e") == "cdez"
    assert (initial_folder in table.stored.folders()) == bool(untouched_rows)
