import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    parse_utc,
    to_multiset,
    append_tables,
)
from waybook import streaming
from waybook.errors import StorageError
from waybook.sources.stored import StoredTable
from waybook.sources.tables import SCHEMAS

STREAMED_TABLES = {
    streaming.stream_shipment_listing_geo: ["shipments"],
    streaming.stream_high_cost_alerts: ["shipments"],
    streaming.stream_province_daily_counts: ["shipments"],
    streaming.stream_orders_shipments_join: ["shipments", "sales_orders"],
    streaming.stream_overdue_high_cost_orders: ["shipments", "sales_orders"],
    streaming.stream_high_cost_listing_upsert: ["order_changes"],
}

LOOKUP_TABLES = {
    streaming.stream_shipment_listing_geo: ["sales_orders", "customers"],
    streaming.stream_high_cost_alerts: ["sales_orders", "customers", "alerts/data"],
    streaming.stream_province_daily_counts: ["sales_orders", "customers"],
    streaming.stream_orders_shipments_join: ["arrived/data"],
    streaming.stream_high_cost_listing_upsert: ["shipments", "customers"],
}


def read_all_tables(folder: Path) -> dict[str, pa.Table]:
    return {name: pq.read_table(folder / f"{name}.parquet") for name in SCHEMAS}


def check_streams_concurrently(check, folder: Path) -> None:
    """Run `check(job, its own folder)` for all streams at once, since small ones mostly wait."""

    def check_one(job) -> None:
        try:
            check(job, folder / job.__name__)
        except Exception as error:
            error.add_note(f"in {job.__name__}")
            raise

    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        list(pool.map(check_one, STREAMED_TABLES))


def test_a_stream_that_lost_its_checkpoint_refuses_to_go_on(spark, odd, tmp_path):
    StoredTable(spark, f"{tmp_path}/high_cost_alerts/alerts").append(
        spark.range(1), batch=0
    )
    with pytest.raises(StorageError):
        streaming.stream_high_cost_alerts(spark, odd, tmp_path)


def test_an_overdue_order_is_listed_by_the_clock_and_withdrawn_by_a_late_row(
    spark, tmp_path
):
    source = append_tables(
        tmp_path / "in", sales_orders=[(1, 1, "30000", "2025-01-01 00:00:00")]
    )

    def listed_after(order_id: int | None, shipped_at: str) -> list:
        append_tables(source, shipments=[(order_id, 1, "A 1", shipped_at)])
        return list(
            to_multiset(
                streaming.stream_overdue_high_cost_orders(spark, source, tmp_path)
            )
        )

    assert listed_after(2, "2025-01-08 00:00:00") == []
    assert listed_after(None, "2025-01-08 00:00:01") == [
        (1, 30000, parse_utc("2025-01-08"), None)
    ]
    assert listed_after(1, "2025-01-08 00:00:00") == []


def test_a_running_stream_takes_in_files_as_they_come(spark, tmp_path):
    job = streaming.stream_high_cost_alerts
    source = append_tables(
        tmp_path / "in", **odd_rows.TABLES | {"shipments": odd_rows.SHIPMENTS[:2]}
    )
    running = threading.Thread(
        target=job, args=(spark, source, tmp_path, "100 milliseconds")
    )

    def alerts_after_batch(number: int):
        for _ in range(600):
            alerts = StoredTable(spark, f"{tmp_path}/high_cost_alerts/alerts")
            if alerts.marks.get("batch") == number:
                return alerts.read()
            time.sleep(0.2)
        raise TimeoutError(f"batch {number} was not stored")

    running.start()
    try:
        assert alerts_after_batch(0).count() == 1
        append_tables(source, shipments=odd_rows.SHIPMENTS[2:])
        assert_matches_sql(job, alerts_after_batch(1), source)
    finally:
        for query in spark.streams.active:
            query.stop()
        running.join()
