"""Streaming jobs that consume orders alongside shipments, or an order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.times import MICROS_PER_HOUR, add_hours
from waybook.loads.incremental import get_pending_changes
from waybook.operators.frames import union_by_name
from waybook.operators.joins import narrowed_for_join, salted_join
from waybook.plans.changes import build_revised_listing, get_active_orders
from waybook.plans.listing import LISTING_COLUMNS, LISTING_INPUTS, listing
from waybook.sources.revised import RevisionedTable
from waybook.sources.scratch import OutputPath, checkpoint
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables
from waybook.streaming.runner import StreamJob, is_batch_committed


def stream_orders_shipments_join(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    every: str | None = None,
    max_files: int | None = None,
    within_hours: int = 720,
) -> DataFrame:
    """Join streaming orders to shipments sent at most `within_hours` after the order was placed.

    Either side may arrive first and arbitrarily late, so no row can be evicted. A native
    stream-stream join would keep everything in state, with each order in a single task. Instead,
    events go to a history table, and each batch reads only the IDs and time range it can match.
    """
    job = StreamJob(spark, "orders_with_shipments", output, every, max_files)
    sink = StoredTable(spark, f"{job.folder}/pairs")
    history = StoredTable(spark, f"{job.folder}/arrived", sorted_by="order_id")
    interval_micros = within_hours * MICROS_PER_HOUR

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(sink, batch_id):
            join_inputs = [(batch_df, batch_df)]
            if history.exists:
                start, end = batch_df.agg(
                    F.min("micros") - interval_micros, F.max("micros") + interval_micros
                ).first()
                history_df = history.read().filter(F.col("micros").between(start, end))
                history_df = narrowed_for_join(history_df, batch_df.select("order_id"))
                join_inputs += [(batch_df, history_df), (history_df, batch_df)]
            sink.append(
                union_by_name(
                    _join_within_interval(*pair, interval_micros)
                    for pair in join_inputs
                ),
                batch=batch_id,
            )
        history.append(batch_df, batch=batch_id)

    # Store timestamps as integers, for which Parquet always has column statistics.
    orders = job.arriving(source, "sales_orders").selectExpr(
        "true AS is_order",
        "id AS order_id",
        "unix_micros(ordered_at) AS micros",
        "customer_id",
        "cost",
    )
    shipments = job.arriving(source, "shipments").selectExpr(
        "false AS is_order", "order_id", "unix_micros(shipped_at) AS micros", "address"
    )
    events_df = union_by_name([orders, shipments]).filter(
        "order_id IS NOT NULL AND micros IS NOT NULL"
    )
    job.run(events_df, process_batch, history)
    return sink.read()


def _join_within_interval(
    order_events: DataFrame, shipment_events: DataFrame, interval_micros: int
) -> DataFrame:
    """Range join orders to shipments, using time buckets to limit fan-out on repeated IDs."""
    bucket_expr = f"micros DIV {max(interval_micros, 1):d}"
    orders = order_events.filter("is_order").selectExpr(
        "order_id",
        "customer_id",
        "cost",
        "micros AS ordered",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS period",
    )
    shipments = shipment_events.filter("NOT is_order").selectExpr(
        "order_id", "address", "micros AS shipped", f"{bucket_expr} AS period"
    )
    return (
        salted_join(shipments, orders, ["order_id", "period"], right_like=orders)
        .filter((F.col("shipped") - F.col("ordered")).between(0, interval_micros))
        .selectExpr(
            "order_id",
            "customer_id",
            "cost",
            "timestamp_micros(ordered) AS ordered_at",
            "address",
            "timestamp_micros(shipped) AS shipped_at",
        )
    )


def stream_overdue_high_cost_orders(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    every: str | None = None,
    max_files: int | None = None,
    threshold: Amount = HIGH_COST,
    due_hours: int = 168,
) -> DataFrame:
    """Track the high-cost orders that had no shipment within `due_hours`.

    Event time is the latest shipment timestamp seen. An order is listed once event time passes its
    deadline, and retracted if a late row shows that it shipped on time. The streaming state is one
    small aggregate per order, and each batch writes only the aggregates that it updated.
    """
    job = StreamJob(spark, "overdue_orders", output, every, max_files)
    candidates = RevisionedTable(spark, f"{job.folder}/watched", "order_id")

    orders = job.arriving(source, "sales_orders").filter(is_high_cost(threshold))
    orders = orders.selectExpr("id AS order_id", "cost", "ordered_at").dropna()
    shipments = job.arriving(source, "shipments").select("order_id", "shipped_at")
    order_summaries = (
        union_by_name([orders, shipments.filter("shipped_at IS NOT NULL")])
        .groupBy("order_id")
        .agg(
            F.max("cost").alias("cost"),
            add_hours(F.min("ordered_at"), due_hours).alias("deadline"),
            F.min("shipped_at").alias("first_shipped_at"),
            F.max(F.unix_micros("shipped_at")).alias("clock"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = checkpoint(batch_df)
        previous_max_event_time = F.lit(candidates.stored.marks.get("clock"))
        max_event_time = updated_df.agg(
            F.greatest(F.max("clock"), previous_max_event_time)
        ).first()[0]
        deadlines_df = updated_df.filter("deadline IS NOT NULL").drop("clock")
        candidates_df = deadlines_df.filter(
            "first_shipped_at IS NULL OR first_shipped_at > deadline"
        )
        if candidates.stored.exists:
            revision = {"revision": F.lit(batch_id).cast("bigint")}
            deadlines_df = deadlines_df.withColumns(revision)
            candidates_df = candidates_df.withColumns(revision)
            candidates.revise(
                deadlines_df, candidates_df, batch=batch_id, clock=max_event_time
            )
        else:
            candidates.start_with(candidates_df, batch=batch_id, clock=max_event_time)

    job.run(order_summaries, process_batch, candidates.stored, stateful=True)
    return get_overdue_orders(candidates)


def get_overdue_orders(candidates: RevisionedTable) -> DataFrame:
    """Return the candidate orders whose deadline is before the latest committed event time."""
    max_event_time = F.timestamp_micros(
        F.lit(candidates.stored.marks["clock"]).cast("bigint")
    )
    return candidates.read().filter(F.col("deadline") < max_event_time)


def stream_high_cost_listing_upsert(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    every: str | None = None,
    max_files: int | None = None,
    threshold: Amount = HIGH_COST,
) -> DataFrame:
    """Upsert a stream of order changes into the stored high-cost report.

    The report is initialized from the base orders. Each batch replaces the rows of the orders that
    it changes, unless a newer change to the same order has already been applied.
    """
    job = StreamJob(spark, "high_cost_report", output, every, max_files)
    tables = open_tables(spark, source, *LISTING_INPUTS)
    high_cost = is_high_cost(threshold)
    report = RevisionedTable(spark, f"{job.folder}/report", "order_id")
    report.start_with(
        listing(tables).filter(high_cost).select("order_id", *LISTING_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = get_pending_changes(report, batch_df)
        revised_df = build_revised_listing(
            tables, get_active_orders(pending_df).filter(high_cost)
        )
        report.revise(pending_df, revised_df, batch=batch_id)

    job.run(job.arriving(source, "order_changes"), process_batch, report.stored)
    return report.read()
