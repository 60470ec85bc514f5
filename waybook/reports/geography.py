"""Reports on the geographic listing, by province and locality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybook.functions.money import COST_SUM_TYPE, HIGH_COST, Amount, is_high_cost
from waybook.functions.times import add_hours, utc_month
from waybook.operators.frames import get_shuffle_partitions, union_by_name
from waybook.operators.joins import (
    broadcast_if_few,
    broadcast_if_small,
    splittable_join,
)
from waybook.plans.listing import (
    GEO_LISTING_INPUTS,
    localities,
    shipments,
    join_shipments,
    join_geography,
)
from waybook.plans.weights import (
    get_listed_orders,
    compute_order_weights,
    get_weighted_geo_shipments,
)
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Source, Tables, open_tables

PLACE_COLUMNS = ("province", "locality")
ROLLUP_LEVELS = ["locality", "province", "total"]


def geography_rollup(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Roll up the geographic listing to locality, province and grand total.

    Places are grouped by name. An order and its cost are counted once in each group it was shipped
    to, so only the two row counts are additive across levels.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    # Use locality ids in the large shuffles and look up the names afterwards.
    places = _build_place_lookup(tables)
    matched = (
        shipments(tables)
        .filter("order_id IS NOT NULL")
        .join(places, "locality_id", "semi")
    )
    destinations = matched.groupBy("order_id", "locality_id").count()
    # Checkpoint the inputs shared by both branches to avoid scanning every table twice.
    destinations = checkpoint(destinations)
    orders = checkpoint(get_listed_orders(tables))
    order_totals = _aggregate_order_totals(destinations, orders, places, threshold)
    per_place = union_by_name(
        [order_totals, _count_customers_served(destinations, orders, places)]
    )

    def sum_first_occurrences(measure: str) -> Column:
        return F.sum(F.when(F.col("level") <= F.col("first_up_to"), F.col(measure)))

    return (
        _expand_rollup_levels(per_place)
        .groupBy("level", *PLACE_COLUMNS)
        .agg(
            F.sum("listing_rows").alias("listing_rows"),
            F.sum("high_cost_rows").alias("high_cost_rows"),
            sum_first_occurrences("order_count").alias("order_count"),
            sum_first_occurrences("customer_count").alias("customer_count"),
            sum_first_occurrences("order_cost").cast(COST_SUM_TYPE).alias("order_cost"),
        )
        .withColumn("level", F.get(F.lit(ROLLUP_LEVELS), "level"))
    )


def _build_place_lookup(tables: Tables) -> DataFrame:
    """Return one row per (locality_id, province, locality), with the join fan-out in `matches`."""
    places = join_geography(localities(tables).select("locality_id").distinct(), tables)
    return broadcast_if_few(
        places.groupBy("locality_id", *PLACE_COLUMNS).agg(F.count("*").alias("matches"))
    )


def _aggregate_order_totals(
    destinations: DataFrame, orders: DataFrame, places: DataFrame, threshold: Amount
) -> DataFrame:
    """Aggregate order metrics by place and `first_up_to`."""
    high_cost_weight = F.when(is_high_cost(threshold), F.col("weight")).otherwise(0)
    per_order = orders.groupBy("order_id").agg(
        F.sum("weight").alias("weight"),
        F.sum(high_cost_weight).alias("high_cost_weight"),
        F.sum_distinct("cost").alias("cost"),
    )
    return (
        _join_places(destinations, "order_id", places)
        .join(per_order, "order_id")
        .groupBy(*PLACE_COLUMNS, "first_up_to")
        .agg(
            F.expr("sum(count * matches * weight) AS listing_rows"),
            F.expr("sum(count * matches * high_cost_weight) AS high_cost_rows"),
            F.count("*").alias("order_count"),
            F.sum("cost").alias("order_cost"),
        )
    )


def _count_customers_served(
    destinations: DataFrame, orders: DataFrame, places: DataFrame
) -> DataFrame:
    """Count customers by place and `first_up_to`."""
    order_customers = orders.select("order_id", "customer_id").distinct()
    joined = splittable_join(destinations, order_customers, "order_id").select(
        "customer_id", "locality_id"
    )
    return (
        _join_places(joined.distinct(), "customer_id", places)
        .groupBy(*PLACE_COLUMNS, "first_up_to")
        .agg(F.count("*").alias("customer_count"))
    )


def _join_places(df: DataFrame, key: str, places: DataFrame) -> DataFrame:
    """Join place names to `df`, which must be unique on `key` and locality_id.

    `first_up_to` is the highest `ROLLUP_LEVELS` index at which a row is the first occurrence of its
    key in its group, or null if there is none. A key has no more rows than `places`, so window
    partitions stay small.
    """
    window = Window.partitionBy(key).orderBy(*PLACE_COLUMNS)
    unchanged = {
        name: F.lag(name).over(window).eqNullSafe(F.col(name)) for name in PLACE_COLUMNS
    }
    first_occurrence_level = (
        F.when(F.row_number().over(window) == 1, 2)
        .when(~unchanged["province"], 1)
        .when(~unchanged["locality"], 0)
    )
    # AQE would coalesce these narrow rows into partitions that are too large once names are joined.
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return repartitioned.join(places, "locality_id").withColumn(
        "first_up_to", first_occurrence_level
    )


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Emit each row once per `ROLLUP_LEVELS` index, with rolled-up place columns set to null."""
    stack_expr = "stack(3, 0, province, locality, 1, province, NULL, 2, NULL, NULL)"
    other_columns = [column for column in df.columns if column not in PLACE_COLUMNS]
    return df.selectExpr(f"{stack_expr} AS (level, province, locality)", *other_columns)


def top_orders_per_province(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Rank the highest-cost orders shipped to each province. Ties share a rank and are all kept.

    Each partition is first reduced to its local top orders. Their distinct costs are then ranked
    instead of the orders, so large numbers of ties are never shuffled to a single task.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    counts = (
        join_geography(shipments(tables), tables)
        .groupBy("order_id", "province_id")
        .count()
    )
    orders = counts.join(
        compute_order_weights(tables).filter("cost IS NOT NULL"), "order_id"
    ).selectExpr(
        "province_id", "order_id", "cost", "count * costed_weight AS listing_rows"
    )
    local_window = Window.partitionBy("province_id", "task").orderBy(F.desc("cost"))
    candidates = checkpoint(
        orders.withColumn("task", F.spark_partition_id())
        .withColumn("local_rank", F.rank().over(local_window))
        .filter(F.col("local_rank") <= top)
    )
    province_window = Window.partitionBy("province_id").orderBy(F.desc("cost"))
    rank = F.sum("count").over(province_window) - F.col("count") + 1
    ranks = (
        candidates.groupBy("province_id", "cost").count().withColumn("cost_rank", rank)
    )
    top_costs = broadcast_if_small(
        ranks.filter(F.col("cost_rank") <= top), tables.provinces, top
    )
    ranked = candidates.join(top_costs, ["province_id", "cost"])
    return ranked.select(*orders.columns, F.col("cost_rank").cast("int"))


def orders_split_across_provinces(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders shipped to multiple provinces, which are counted in each province's report."""
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    # After the count, the size of the localities table bounds each order's window and sets.
    window = Window.partitionBy("order_id")
    split_orders = (
        join_geography(shipments(tables), tables)
        .groupBy("order_id", "locality_id", "province_id")
        .count()
        .withColumn(
            "is_split",
            F.min("province_id").over(window) < F.max("province_id").over(window),
        )
        .filter("is_split")
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_set("province_id")).alias("province_ids"),
            F.count_distinct("locality_id").alias("locality_count"),
            F.sum("count").alias("shipments"),
        )
    )
    return split_orders.join(compute_order_weights(tables), "order_id").selectExpr(
        "order_id",
        "province_ids",
        "locality_count",
        "shipments * weight AS listing_rows",
        "cost",
    )


def province_monthly_trend(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Count monthly listing rows per province, zero-filled between its first and last month."""
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS, "shipments.shipped_at")
    monthly = (
        get_weighted_geo_shipments(tables, threshold)
        .filter("shipped_at IS NOT NULL")
        .groupBy("province_id", utc_month("shipped_at").alias("month"))
        .agg(
            F.sum("weight").alias("all_rows"),
            F.sum("high_cost_weight").alias("high_rows"),
        )
    )
    next_month = F.lead("month").over(
        Window.partitionBy("province_id").orderBy("month")
    )
    gap_filled = (
        monthly.withColumn("until", F.coalesce(F.add_months(next_month, -1), "month"))
        .withColumn(
            "ship_month", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            "province_id",
            "ship_month",
            "IF(ship_month = month, all_rows, 0) AS listing_rows",
            "IF(ship_month = month, high_rows, 0) AS high_cost_rows",
        )
    )
    month_window = Window.partitionBy("province_id").orderBy("ship_month")
    return gap_filled.withColumns(
        {
            "row_change": F.col("listing_rows")
            - F.lag("listing_rows").over(month_window),
            "running_rows": F.sum("listing_rows").over(month_window),
        }
    )


def province_dispatch_times(spark: SparkSession, source: Source) -> DataFrame:
    """Count each province's listing rows, bucketed by the time from order to shipment.

    The five buckets are disjoint. A day is 24 hours and a week 168, with inclusive upper bounds.
    """
    timestamp_columns = ("sales_orders.ordered_at", "shipments.shipped_at")
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS, *timestamp_columns)
    by_order = get_listed_orders(tables, "ordered_at").groupBy("order_id", "ordered_at")
    shipped_at = F.col("shipped_at")
    bucket = (
        F.when(shipped_at < F.col("ordered_at"), "before_order")
        .when(shipped_at <= add_hours("ordered_at", 24), "within_day")
        .when(shipped_at <= add_hours("ordered_at", 168), "within_week")
        .when(shipped_at > F.col("ordered_at"), "later")
        .otherwise("undated")
    )
    joined = join_shipments(
        by_order.agg(F.sum("weight").alias("weight")), tables, grouped=True
    )
    bucket_counts = [
        F.expr(f"sum(IF(speed = '{name}', weight, 0)) AS {name}")
        for name in ("undated", "before_order", "within_day", "within_week", "later")
    ]
    by_province = (
        join_geography(joined, tables)
        .withColumn("speed", bucket)
        .groupBy("province_id")
    )
    return by_province.agg(F.sum("weight").alias("listing_rows"), *bucket_counts)
