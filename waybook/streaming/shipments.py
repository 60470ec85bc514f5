"""Streaming jobs that join incoming shipments to static tables.

Late rows must never be dropped, so these jobs use no watermark. They also avoid stateful operators,
which would disable adaptive query execution and its skew join handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.times import add_hours, utc_day
from waybook.operators.joins import narrowed_for_join
from waybook.plans.listing import (
    CUSTOMER_INPUTS,
    GEO_LISTING_COLUMNS,
    LOCALITY_INPUTS,
    ORDER_INPUTS,
    PROVINCE_INPUTS,
    SHIPMENT_KEY,
    prune_tables_for_batch,
    geo_listing,
    join_shipments,
)
from waybook.plans.weights import compute_order_weights, get_weighted_geo_shipments
from waybook.sources.scratch import OutputPath
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables
from waybook.streaming.runner import StreamJob

STATIC_INPUTS = (*CUSTOMER_INPUTS, *ORDER_INPUTS, *LOCALITY_INPUTS, *PROVINCE_INPUTS)


def stream_shipment_listing_geo(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Append each incoming shipment's rows to a stored geographic listing, exactly once."""
    job = StreamJob(spark, "geo_listing", output, every, max_files)
    tables = open_tables(spark, source, *STATIC_INPUTS)
    sink = StoredTable(spark, f"{job.folder}/listing")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listing_df = geo_listing(prune_tables_for_batch(tables, batch_df))
        sink.append(
            listing_df.select(*GEO_LISTING_COLUMNS, "shipped_at"), batch=batch_id
        )

    job.run(
        job.arriving(source, "shipments").select(*SHIPMENT_KEY), process_batch, sink
    )
    return sink.read()


def stream_high_cost_alerts(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    every: str | None = None,
    max_files: int | None = None,
    threshold: Amount = HIGH_COST,
) -> DataFrame:
    """Emit one alert per high-cost shipment, regardless of how often or how late it is resent.

    Each batch is deduplicated against the stored alerts, so no separate state is needed.
    """
    job = StreamJob(spark, "high_cost_alerts", output, every, max_files)
    tables = open_tables(spark, source, *CUSTOMER_INPUTS, *ORDER_INPUTS)
    tables = tables.using(
        sales_orders=tables.sales_orders.filter(is_high_cost(threshold))
    )
    alerts = StoredTable(spark, f"{job.folder}/alerts", sorted_by="order_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_tables = prune_tables_for_batch(tables, batch_df)
        costs_df = compute_order_weights(batch_tables).select("order_id", "cost")
        new_df = join_shipments(costs_df, batch_tables, grouped=True).distinct()
        if alerts.exists:
            existing_df = narrowed_for_join(alerts.read(), batch_df.select("order_id"))
            join_condition = [
                new_df[key].eqNullSafe(existing_df[key]) for key in SHIPMENT_KEY
            ]
            new_df = new_df.join(existing_df, join_condition, "anti")
        alerts.append(new_df, batch=batch_id)

    job.run(
        job.arriving(source, "shipments").select(*SHIPMENT_KEY), process_batch, alerts
    )
    return alerts.read()


def stream_province_daily_counts(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    every: str | None = None,
    max_files: int | None = None,
    threshold: Amount = HIGH_COST,
    late_hours: int = 24,
) -> DataFrame:
    """Maintain counts per province and UTC day. Late rows update the counts for their ship date."""
    job = StreamJob(spark, "province_daily_counts", output, every, max_files)
    tables = open_tables(spark, source, *STATIC_INPUTS)
    counts = StoredTable(spark, f"{job.folder}/counts")
    is_late = F.col("recorded_at") > add_hours("shipped_at", late_hours)
    measures = {
        "listing_rows": F.col("weight"),
        "high_cost_rows": F.col("high_cost_weight"),
        "late_rows": F.when(is_late, F.col("weight")).otherwise(0),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = get_weighted_geo_shipments(
            prune_tables_for_batch(tables, batch_df), threshold
        ).select(
            "province_id",
            utc_day("shipped_at").alias("ship_date"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        if counts.exists:
            df = df.unionByName(counts.read())
        grouped = df.groupBy("province_id", "ship_date")
        counts.replace(
            grouped.agg(*(F.sum(name).alias(name) for name in measures)), batch=batch_id
        )

    shipments = (
        job.arriving(source, "shipments")
        .filter("shipped_at IS NOT NULL")
        .drop("address")
    )
    job.run(shipments, process_batch, counts)
    return counts.read()
