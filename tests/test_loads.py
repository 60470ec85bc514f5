import csv
import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    append_tables,
    run_sql,
    stopping_at_commit,
)
from waybook import loads, views
from waybook.errors import MissingTableError, StorageError
from waybook.jobs import load_reference_sql
from waybook.loads.exports import ProvinceExport
from waybook.loads.incremental import BATCH_END_DATES
from waybook.sources.revised import RevisionedTable
from waybook.sources.stored import StoredTable
from waybook.views.stores import FolderViewStore


def write_edge_case_tables(folder: Path, **overrides) -> Path:
    return append_tables(folder, **odd_rows.TABLES | overrides)


def exported_files(export_dir: Path) -> list[Path]:
    """List the export's files from current_files.txt, as an external reader would."""
    patterns = (export_dir / "current_files.txt").read_text().splitlines()
    return [file for pattern in patterns for file in export_dir.glob(pattern)]


def test_extract_load_assigns_first_matching_status(spark, odd, tmp_path):
    loaded_df = loads.shipment_extract_load(spark, odd, tmp_path)
    assert to_multiset(loaded_df.select("status")) == {
        ("ok",): 5,
        ("field_count",): 3,
        ("bad_id",): 6,
        ("bad_time",): 8,
    }
    for row in StoredTable(spark, f"{tmp_path}/extract/quarantine").read().collect():
        assert row.raw_line == odd_rows.EXTRACT_LINES[row.line_no - 1]


def test_extract_load_ingests_lines_exactly_once_across_reruns(spark, tmp_path):
    job = loads.shipment_extract_load
    source = write_edge_case_tables(tmp_path / "in")
    with stopping_at_commit(2):
        job(spark, source, tmp_path)
    assert_matches_sql(job, job(spark, source, tmp_path), source)
    append_tables(
        source,
        shipment_extract=[("later.txt", 2, "1|2|a|"), ("later.txt", 3, "1|2|a|")],
    )
    assert_matches_sql(job, job(spark, source, tmp_path), source)


def test_province_export_overwrites_only_target_partition(spark, odd, tmp_path):
    job = loads.listing_export_by_province
    path = f"{tmp_path}/listing_by_province"
    before_df = job(spark, odd, tmp_path)
    folders_before = ProvinceExport(spark, path).stored.folders("province_id=1")
    new_source = write_edge_case_tables(
        tmp_path / "in", shipments=[(10, 101, "Calle Nueva 1")]
    )

    after_df = job(spark, new_source, tmp_path, province_id=2)
    export = ProvinceExport(spark, path)
    assert to_multiset(export.read(2).select("address")) == {("Calle Nueva 1",): 2}
    assert export.stored.folders("province_id=1") == folders_before
    assert_same_rows(
        after_df.filter("province_id <> 2"), before_df.filter("province_id <> 2")
    )

    job(spark, new_source, tmp_path, province_id=4)
    assert ProvinceExport(spark, path).province_ids() == [1, 2]


def test_csv_export_round_trips_arbitrary_text_for_spark_and_external_readers(
    spark, tmp_path
):
    # Synthetic, deliberately malformed addresses.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "'",
        "\0",
        "\ufeff",
    ]
    tokens += ["\x85", "\u2028", "e\u0301", "é", "📦", "null", "a"]
    rng = random.Random(4)
    texts = [None, "", "x" * 30_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(1500)]
    source = append_tables(
        tmp_path / "in",
        customers=[(n, text, rng.choice(texts)) for n, text in enumerate(texts)],
        sales_orders=[(n, n, "20000.1") for n in range(len(texts))],
        shipments=[(n, 1, text) for n, text in enumerate(texts)],
    )
    expected_df = views.high_cost_shipments(spark, source)
    assert_same_rows(loads.high_cost_csv_export(spark, source, tmp_path), expected_df)

    rows = Counter()
    for file in exported_files(tmp_path / "high_cost_csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == expected_df.columns
        rows.update(map(tuple, records))
    assert rows == to_multiset(
        expected_df.withColumn("cost", expected_df.cost.cast("string")).fillna("")
    )


def test_csv_export_overwrites_previous_export(spark, odd, tmp_path):
    loads.high_cost_csv_export(spark, odd, tmp_path)
    result_df = loads.high_cost_csv_export(spark, odd, tmp_path, threshold=10**6)
    assert to_multiset(result_df.select("cost")) == {(Decimal(odd_rows.MAX_COST),): 2}
    files = list(map(str, exported_files(tmp_path / "high_cost_csv")))
    sql_result = run_sql(
        odd, f"SELECT cost FROM read_csv({files}, header=true, all_varchar=true)"
    )
    assert to_multiset(sql_result) == {(odd_rows.MAX_COST,): 2}


def test_province_export_is_idempotent_for_external_readers(spark, odd, tmp_path):
    job = loads.listing_export_by_province
    job(spark, odd, tmp_path)
    stored_df = job(spark, odd, tmp_path)
    files = exported_files(tmp_path / "listing_by_province")
    sql_result = run_sql(
        odd, f"FROM read_parquet({list(map(str, files))}, hive_partitioning=true)"
    )
    assert_same_rows(
        sql_result.select(stored_df.columns), run_sql(odd, load_reference_sql(job))
    )
    folders = sorted(folder.name for folder in {file.parent for file in files})
    assert folders == [
        f"province_id={n}"
        for (n,) in sorted(to_multiset(stored_df.select("province_id")))
    ]


def test_each_manifest_is_one_json_document(spark, odd, tmp_path):
    manifests_df = loads.locality_daily_manifests(spark, odd, tmp_path)
    files = exported_files(tmp_path / "manifests")
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(documents) == manifests_df.count()
    assert all(
        document["stop_count"] == len(document["stops"]) for document in documents
    )


def test_concatenated_pages_match_full_manifests(spark, odd):
    stops_by_manifest = {}
    for page in sorted(
        loads.locality_manifest_pages(spark, odd, page_size=2).collect()
    ):
        assert page.stop_count == 2 or (page.stop_count, page.page_no) == (
            1,
            page.page_count,
        )
        stops_by_manifest.setdefault(page[:2], []).extend(page.stops)
    manifests = loads.locality_daily_manifests(spark, odd).collect()
    assert stops_by_manifest == {manifest[:2]: manifest.stops for manifest in manifests}


def test_incremental_load_resumes_after_mid_batch_failure(spark, odd, tmp_path):
    job = loads.listing_incremental_load
    path = f"{tmp_path}/incremental_listing"
    first_batch_df = job(spark, odd, tmp_path, BATCH_END_DATES[:1], final=False)
    with stopping_at_commit(1):
        job(spark, odd, tmp_path)
    assert_same_rows(StoredTable(spark, path).read(), first_batch_df)

    assert_matches_sql(job, job(spark, odd, tmp_path), odd)
    folders = StoredTable(spark, path).folders()
    assert_matches_sql(job, job(spark, odd, tmp_path), odd)
    assert StoredTable(spark, path).folders() == folders


def test_interrupted_full_load_of_large_tables_keeps_committed_batches(
    spark, odd, tmp_path, as_if_large
):
    job = loads.listing_incremental_load
    with stopping_at_commit(3):
        job(spark, odd, tmp_path)
    committed_df = StoredTable(spark, f"{tmp_path}/incremental_listing").read()
    loaded_df = job(spark, odd, tmp_path)
    assert_matches_sql(job, loaded_df, odd)
    assert_same_rows(committed_df, loaded_df.filter("batch_no < 3"))


def test_incremental_load_rejects_overlapping_batches(spark, odd, tmp_path):
    loads.listing_incremental_load(
        spark, odd, tmp_path, BATCH_END_DATES[:1], final=False
    )
    with pytest.raises(StorageError):
        loads.listing_incremental_load(spark, odd, tmp_path, (date(2024, 6, 1),))
    with pytest.raises(ValueError):
        loads.listing_incremental_load(spark, odd, tmp_path, BATCH_END_DATES[::-1])


def test_interrupted_merge_leaves_previous_version_readable(spark, odd, tmp_path):
    job = loads.order_changes_merge
    with stopping_at_commit(2):
        job(spark, odd, tmp_path)
    previous_df = RevisionedTable(spark, f"{tmp_path}/merged_orders", "id").read()
    assert_same_rows(previous_df, spark.read.parquet(f"{odd}/sales_orders.parquet"))
    assert_matches_sql(job, job(spark, odd, tmp_path), odd)


def test_merge_is_idempotent_on_full_or_partial_change_log_replay(spark, odd, tmp_path):
    job = loads.order_changes_merge
    old_changes = [
        change for change in odd_rows.ORDER_CHANGES if change[0] in (2, 4, 6)
    ]
    for source in (
        odd,
        odd,
        write_edge_case_tables(tmp_path / "in", order_changes=old_changes),
    ):
        assert_matches_sql(job, job(spark, source, tmp_path), odd)


def test_applying_listing_deltas_matches_full_rebuild(spark, tmp_path):
    source = write_edge_case_tables(tmp_path / "in", order_changes=[])
    expected = to_multiset(views.shipment_listing(spark, source))
    for changes in (odd_rows.ORDER_CHANGES[::2], odd_rows.ORDER_CHANGES[1::2], []):
        append_tables(source, order_changes=changes)
        deltas = to_multiset(
            loads.listing_refresh_from_changes(spark, source, tmp_path)
        )
        assert bool(deltas) == bool(changes)
        for _, *row, row_change in deltas:
            expected[tuple(row)] += row_change

    stored_df = RevisionedTable(
        spark, f"{tmp_path}/refreshed_listing", "order_id"
    ).read()
    tables = {
        name: spark.read.parquet(f"{source}/{name}.parquet") for name in odd_rows.TABLES
    }
    tables["sales_orders"] = loads.order_changes_merge(spark, source)
    assert (
        to_multiset(stored_df.drop("order_id"))
        == expected
        == to_multiset(views.shipment_listing(spark, tables))
    )


def test_incremental_merge_writes_only_changed_order(spark, tmp_path):
    job = loads.order_changes_merge
    source = write_edge_case_tables(tmp_path / "in")
    job(spark, source, tmp_path)
    append_tables(
        source, order_changes=[(10**6, 10, "U", 1, "5", "2025-01-01", "2025-01-02")]
    )
    assert_matches_sql(job, job(spark, source, tmp_path), source)
    table = StoredTable(spark, f"{tmp_path}/merged_orders")
    assert set(to_multiset(table.read(table.folders()[-1:]).select("id"))) == {(10,)}


def test_nightly_run_reconciles_all_shipments_and_recovers_from_interruption(
    spark, tmp_path
):
    job = loads.nightly_listing_publication
    output_dir = tmp_path / "nightly"
    # Synthetic depot extract lines; the last one is deliberately malformed.
    lines = ["1|1|Sol 1|", "2|1|Mar 2|\r", "3|1|Luna 3|", "", "x|1|Sol 1|"]
    source = append_tables(
        tmp_path / "in",
        customers=[(1, "Ana", "Ruiz")],
        sales_orders=[(1, 1, "5"), (2, 1, "5"), (3, 1, "30000")],
        order_changes=[(1, 2, "U", 1, "20001"), (2, 3, "D")],
        shipments=[(1, 1, "Sol 1")] * 2,
        localities=[(1, "Centro", 1)],
        provinces=[(1, "Sur")],
    )
    with pytest.raises(MissingTableError, match="shipment_extract"):
        job(spark, source, tmp_path)
    assert not output_dir.exists()

    def read_published_rows() -> list[list]:
        columns = {
            "rejected_lines": ["status", "raw_line"],
            "unlisted_shipments": ["address", "reason"],
            "high_cost_report": ["address", "cost"],
        }
        dfs = [
            StoredTable(spark, f"{output_dir}/{t}").read().select(c)
            for t, c in columns.items()
        ]
        view_df = (
            FolderViewStore(spark, f"{output_dir}/views")
            .read("shipment_listing")
            .select("address")
        )
        return [sorted(to_multiset(df).elements()) for df in (view_df, *dfs)]

    expected = [
        [("Mar 2",), ("Sol 1",)],
        [("bad_id", "x|1|Sol 1|")],
        [("Luna 3", "no_order")],
        [("Mar 2", 20001)],
    ]
    append_tables(
        source,
        shipment_extract=[("a.txt", *line) for line in enumerate(lines, start=1)],
    )
    job(spark, source, tmp_path)
    assert read_published_rows() == expected
    append_tables(source, shipments=[(1, 1, "Río 4")])
    with stopping_at_commit(3):
        job(spark, source, tmp_path)
    assert read_published_rows() == expected
    job(spark, source, tmp_path)
    assert read_published_rows() == [
        [("Mar 2",), ("Río 4",), ("Sol 1",)],
        *expected[1:],
    ]
