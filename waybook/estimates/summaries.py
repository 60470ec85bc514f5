"""Listing statistics computed from sketches, aggregates and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.times import utc_month
from waybook.operators.frames import union_by_name
from waybook.operators.percentiles import exact_percentiles
from waybook.operators.sampling import sample_per_group
from waybook.plans.listing import (
    GEO_LISTING_INPUTS,
    LISTING_COLUMNS,
    LISTING_INPUTS,
    geo_listing,
    join_shipments,
    join_geography,
)
from waybook.plans.weights import (
    get_listed_orders,
    compute_order_weights,
    get_shipped_orders,
)
from waybook.sources.scratch import OutputPath, checkpoint, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def approx_customers_by_province(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Estimate distinct customers per province, by UTC month and overall.

    One HyperLogLog sketch per province and month is stored as `customer_sketches` in `output`.
    Estimates use only the sketches, so other periods can be computed without rescanning shipments.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS, "shipments.shipped_at")
    orders_df = get_listed_orders(tables).groupBy("order_id", "customer_id")
    orders_df = orders_df.agg(F.sum("weight").alias("weight"))
    shipped_df = join_shipments(orders_df, tables, grouped=True).filter(
        "shipped_at IS NOT NULL"
    )
    sketch_table = StoredTable(
        spark, resolve_output_path(spark, output, "customer_sketches")
    )
    sketch_table.replace(
        join_geography(shipped_df, tables)
        .groupBy("province_id", utc_month("shipped_at").alias("month"))
        .agg(
            F.sum("weight").alias("listing_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    return estimate_customers_from_sketches(sketch_table.read())


def estimate_customers_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per province for each month and overall (period "all")."""
    period = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        sketches_df.withColumn("period", period)
        .groupBy("province_id", "period")
        .agg(
            F.sum("listing_rows").alias("listing_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def approx_cost_percentiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = (50, 75, 90, 99)
) -> DataFrame:
    """Compute listing cost percentiles per province to help evaluate the high-cost threshold.

    A histogram locates the bin containing each percentile. Sorting that bin then gives the exact
    value at full decimal precision.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    costs_df = checkpoint(
        geo_listing(tables).filter("cost IS NOT NULL").select("province_id", "cost")
    )
    percentiles_df = exact_percentiles(costs_df, "province_id", "cost", percentiles)
    return percentiles_df.toDF("province_id", "pct", "cost_count", "cost_estimate")


def approx_dominant_keys(
    spark: SparkSession, source: Source, percent: float = 1.0
) -> DataFrame:
    """Find customers, orders and localities that account for at least `percent` of listing rows.

    These hot keys skew the listing's joins. The counts are exact: they are products of per-table
    counts, which is cheaper than materializing the listing to build a sketch.
    """
    tables = open_tables(spark, source, *LISTING_INPUTS, "shipments.locality_id")
    order_keys_df = get_shipped_orders(tables).selectExpr(
        "stack(2, 'order_id', bigint(order_id), 'customer_id', bigint(customer_id))"
        " AS (key_name, key_value)",
        "weight",
    )
    weighted_df = join_shipments(compute_order_weights(tables), tables, grouped=True)
    locality_keys_df = weighted_df.filter("locality_id IS NOT NULL").selectExpr(
        "'locality_id' AS key_name", "locality_id AS key_value", "weight"
    )
    counts_df = (
        union_by_name([order_keys_df, locality_keys_df])
        .groupBy("key_name", "key_value")
        .agg(F.sum("weight").alias("row_estimate"))
    )
    totals_df = counts_df.groupBy("key_name").agg(
        F.sum("row_estimate").alias("total_rows")
    )
    return counts_df.join(F.broadcast(totals_df), "key_name").filter(
        F.col("row_estimate") * 100.0 >= F.col("total_rows") * percent
    )


def high_cost_audit_sample(
    spark: SparkSession,
    source: Source,
    threshold: Amount = HIGH_COST,
    size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible random sample of high-cost shipments per province for manual audit."""
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    population_df = geo_listing(tables).filter(is_high_cost(threshold))
    population_df = population_df.select("province_id", "order_id", *LISTING_COLUMNS)
    return sample_per_group(population_df, "province_id", size, seed)
