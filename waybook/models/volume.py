"""Forecast shipment volume per province."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.times import utc_day
from waybook.plans.listing import GEOGRAPHY_INPUTS, shipments, join_geography
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Source, open_tables

# Shipment count at which a province's weekly seasonality has the same weight as the global one.
SEASONALITY_PRIOR = 2000

# The trend is shrunk by half when the training weeks have this standard deviation.
TREND_PRIOR_WEEKS = 8


def province_volume_forecast(
    spark: SparkSession,
    source: Source,
    start: date = date(2025, 10, 6),
    days: int = 28,
    half_life_weeks: float = 16.0,
) -> DataFrame:
    """Forecast shipments per province and UTC day from `start`, alongside actual counts to date.

    Each forecast is the product of the weekly total across provinces, the province's share and the
    weekday's share. Trains on all days before `start`, with exponentially decaying weights that
    halve every `half_life_weeks`.
    """
    if days < 1 or half_life_weeks <= 0:
        raise ValueError("days and half_life_weeks must be positive")
    tables = open_tables(spark, source, *GEOGRAPHY_INPUTS, "shipments.shipped_at")
    day_offset = F.datediff(utc_day("shipped_at"), F.lit(start)).alias("day")
    shipment_days_df = join_geography(shipments(tables), tables).select(
        "province_id", day_offset
    )
    daily_counts_df = checkpoint(
        shipment_days_df.filter(F.col("day") < days)
        .groupBy("province_id", "day")
        .count()
    )

    week = F.floor(F.col("day") / 7).cast("int")
    weekday = F.pmod("day", F.lit(7))
    weighted_count = F.col("count") * F.pow(2.0, week / half_life_weeks)
    weekday_totals = F.array(
        [F.zeroifnull(F.sum(F.when(weekday == n, weighted_count))) for n in range(7)]
    )
    volume_aggs = [
        weekday_totals.alias("rhythm"),
        F.sum(weighted_count).alias("volume"),
    ]
    history_df = daily_counts_df.filter("day < 0")
    trend_aggs = [
        F.sum(weighted_count * week).alias("moment"),
        F.min(week).alias("since"),
    ]
    global_stats = history_df.agg(*volume_aggs, *trend_aggs).first()

    weekly_factors = np.zeros((days + 6) // 7)
    global_shares = np.zeros(7)
    if global_stats.volume:
        global_shares = np.array(global_stats.rhythm) / global_stats.volume
        mean_week = global_stats.moment / global_stats.volume
        weekly_factors = forecast_weekly_factors(
            mean_week, global_stats.since, half_life_weeks, len(weekly_factors)
        )
    prior = F.get(F.lit((SEASONALITY_PRIOR * global_shares).tolist()), weekday)
    weekday_share = (F.get("rhythm", weekday) + prior) / (
        F.col("volume") + SEASONALITY_PRIOR
    )
    forecast = (
        F.col("volume") * F.get(F.lit(weekly_factors.tolist()), week) * weekday_share
    )
    return (
        history_df.groupBy("province_id")
        .agg(*volume_aggs)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .join(daily_counts_df.filter("day >= 0"), ["province_id", "day"], "left")
        .select(
            "province_id",
            F.date_add(F.lit(start), "day").alias("ship_date"),
            F.zeroifnull("count").alias("actual_rows"),
            forecast.alias("forecast"),
        )
    )


def forecast_weekly_factors(
    mean_week: float, first_week: int, half_life: float, weeks_ahead: int
) -> np.ndarray:
    """Forecast each future week's shipments per unit of decay-weighted volume.

    Past weeks run from `first_week` to -1. `mean_week` is the decay-weighted mean shipment week.
    With constant volume it equals the mean week under the decay weights alone; its offset from
    that baseline gives the least-squares growth rate.
    """
    weeks = np.arange(first_week, 0)
    weights = 2.0 ** (weeks / half_life)
    baseline_week = np.average(weeks, weights=weights)
    variance = np.average((weeks - baseline_week) ** 2, weights=weights)
    growth_rate = (mean_week - baseline_week) / (variance + TREND_PRIOR_WEEKS**2)
    return (
        np.exp(growth_rate * (np.arange(weeks_ahead) - baseline_week)) / weights.sum()
    )
