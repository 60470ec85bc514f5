"""Incremental loads of stored tables. Every job is idempotent and safe to rerun if interrupted."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.errors import StorageError
from waybook.functions.times import utc_midnight, utc_month
from waybook.operators.frames import union_by_name
from waybook.operators.joins import salted_join
from waybook.plans.changes import (
    CHANGE_INPUTS,
    get_latest_changes,
    build_revised_listing,
    get_active_orders,
)
from waybook.plans.listing import (
    LISTING_COLUMNS,
    LISTING_INPUTS,
    ORDER_INPUTS,
    find_listing_hot_keys,
    prune_tables_for_batches,
    listing,
)
from waybook.sources.revised import RevisionedTable
from waybook.sources.scratch import OutputPath, checkpoint, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables

BATCH_END_DATES = (date(2025, 1, 1), date(2025, 7, 1), date(2025, 12, 1))


def listing_incremental_load(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    batch_ends: tuple[date, ...] = BATCH_END_DATES,
    final: bool = True,
) -> DataFrame:
    """Append to the stored listing in batches by `recorded_at`, to capture late-arriving shipments.

    Each date in `batch_ends` is a batch's exclusive upper bound, at midnight UTC. If `final` is
    true, one more batch loads all remaining rows, including those with a null `recorded_at`;
    otherwise later runs can add more end dates. Each batch is committed atomically with its
    completion marker to the table `incremental_listing` in `output`.
    """
    if list(batch_ends) != sorted(set(batch_ends)):
        raise ValueError("batch_ends must ascend")
    timestamp_inputs = ("shipments.shipped_at", "shipments.recorded_at")
    tables = open_tables(spark, source, *LISTING_INPUTS, *timestamp_inputs)
    target = StoredTable(
        spark, resolve_output_path(spark, output, "incremental_listing")
    )
    end_dates = [*batch_ends, None] if final else list(batch_ends)
    planned = [end.isoformat() if end else "rest" for end in end_dates]
    completed = target.marks.get("batches", [])
    if any(actual != expected for actual, expected in zip(completed, planned)):
        raise StorageError(f"{target.path} was loaded in other batches: {completed}")

    periods = list(zip([None, *end_dates], end_dates))[len(completed) :]
    if not periods:
        return target.read()
    pending_df = tables.shipments.filter(
        _recorded_between(periods[0][0], end_dates[-1])
    )
    batches = prune_tables_for_batches(
        tables.using(shipments=pending_df), [_recorded_between(*p) for p in periods]
    )
    # A full load detects hot keys once. A partial load detects them per batch.
    hot_keys = find_listing_hot_keys(tables) if final and not completed else None
    for batch_no, batch in enumerate(batches, start=len(completed) + 1):
        batch_df = listing(batch, hot_keys).select(
            F.lit(batch_no).alias("batch_no"),
            utc_month("shipped_at").alias("ship_month"),
            *LISTING_COLUMNS,
        )
        target.append(batch_df, batches=planned[:batch_no])
    return target.read()


def _recorded_between(start: date | None, end: date | None) -> Column:
    recorded_at = F.col("recorded_at")
    on_or_after_start = recorded_at >= utc_midnight(start) if start else F.lit(True)
    if end is None:
        return on_or_after_start | recorded_at.isNull()
    return on_or_after_start & (recorded_at < utc_midnight(end))


def order_changes_merge(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Merge the change log (inserts, updates, deletes) into the table `merged_orders` in `output`.

    The table is initialized from the orders. It tracks the latest change applied to each order, so
    the log can be replayed in full or in part, in any order and any number of times. Each run
    writes only the changed orders.
    """
    tables = open_tables(
        spark, source, *ORDER_INPUTS, "sales_orders.ordered_at", *CHANGE_INPUTS
    )
    target = RevisionedTable(
        spark, resolve_output_path(spark, output, "merged_orders"), "id"
    )
    target.start_with(
        tables.sales_orders.select("id", "customer_id", "cost", "ordered_at")
    )
    pending_df = get_pending_changes(target, tables.order_changes)
    if not pending_df.isEmpty():
        target.revise(pending_df, get_active_orders(pending_df))
    return target.read()


def listing_refresh_from_changes(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Apply new order changes to the stored listing and return the added and removed rows.

    The first run initializes `refreshed_listing` in `output` from the original orders.
    After that, only changed orders are joined, compared and written.
    """
    tables = open_tables(spark, source, *LISTING_INPUTS, *CHANGE_INPUTS)
    columns = ["order_id", *LISTING_COLUMNS]
    target = RevisionedTable(
        spark, resolve_output_path(spark, output, "refreshed_listing"), "order_id"
    )
    target.start_with(listing(tables).select(columns))

    pending_df = get_pending_changes(target, tables.order_changes)
    old_df = salted_join(
        target.read(), pending_df.select("order_id"), "order_id", "semi"
    )
    new_df = checkpoint(build_revised_listing(tables, get_active_orders(pending_df)))
    if not pending_df.isEmpty():
        target.revise(pending_df, new_df)
    return (
        union_by_name(
            [old_df.withColumn("sign", F.lit(-1)), new_df.withColumn("sign", F.lit(1))]
        )
        .groupBy(columns)
        .agg(F.sum("sign").alias("row_change"))
        .filter("row_change <> 0")
    )


def get_pending_changes(table: RevisionedTable, changes_df: DataFrame) -> DataFrame:
    """Return each order's latest change, keyed by `table.key`, unless applied or superseded."""
    latest_df = get_latest_changes(changes_df).withColumnRenamed("order_id", table.key)
    return checkpoint(table.unseen(latest_df))
