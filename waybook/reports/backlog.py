"""Backlog of orders awaiting their first shipment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybook.functions.money import COST_SUM_TYPE, HIGH_COST, Amount, is_high_cost
from waybook.functions.times import utc_day
from waybook.operators.frames import union_by_name
from waybook.sources.tables import Source, open_tables

BACKLOG_INPUTS = (
    "sales_orders.id",
    "sales_orders.cost",
    "sales_orders.ordered_at",
    "shipments.order_id",
    "shipments.shipped_at",
)


def daily_order_backlog(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Return the count and total cost of orders awaiting their first shipment for each UTC day.

    An order id opens on its earliest order date, with its maximum cost. It closes on its first
    shipment date, but never before it opens. Gaps between days with activity are forward-filled.
    """
    tables = open_tables(spark, source, *BACKLOG_INPUTS)
    order_events = tables.sales_orders.filter(
        "id IS NOT NULL AND ordered_at IS NOT NULL"
    ).select(
        F.col("id").alias("order_id"), "cost", utc_day("ordered_at").alias("opens")
    )
    ship_events = tables.shipments.filter(
        "order_id IS NOT NULL AND shipped_at IS NOT NULL"
    ).select("order_id", utc_day("shipped_at").alias("leaves"))
    # Union and aggregate instead of joining, so map-side aggregation reduces skewed order ids.
    order_lifecycles = (
        union_by_name([order_events, ship_events])
        .groupBy("order_id")
        .agg(
            F.expr("max(cost) cost"),
            F.expr("min(opens) opens"),
            F.expr("min(leaves) leaves"),
        )
        .filter("opens IS NOT NULL")
    )
    close_date = "IF(leaves < opens, opens, leaves)"
    daily_deltas = (
        order_lifecycles.selectExpr(
            "cost", f"stack(2, opens, 1, {close_date}, -1) AS (day, sign)"
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            F.expr("count_if(sign > 0) AS opened"),
            F.expr("count_if(sign < 0) AS closed"),
            F.sum(F.when(is_high_cost(threshold), F.col("sign")).otherwise(0)).alias(
                "high_cost"
            ),
            F.expr("sum(IF(sign > 0, cost, -cost)) AS cost"),
        )
    )
    # There is at most one row per day, so an unpartitioned window is safe.
    day_window = Window.orderBy("day")
    balances = daily_deltas.withColumns(
        {
            "open_orders": F.sum(F.col("opened") - F.col("closed")).over(day_window),
            "open_high_cost": F.sum("high_cost").over(day_window),
            "open_cost": F.sum("cost").over(day_window),
            "until": F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day"),
        }
    )
    return balances.withColumn(
        "report_date", F.explode(F.sequence("day", "until"))
    ).selectExpr(
        "report_date",
        "IF(report_date = day, opened, 0) AS opened",
        "IF(report_date = day, closed, 0) AS closed",
        "open_orders",
        "open_high_cost",
        f"CAST(coalesce(open_cost, 0) AS {COST_SUM_TYPE}) AS open_cost",
    )
