"""Predict a shipment's province from its address text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.text import fold_case_and_accents
from waybook.functions.times import utc_midnight
from waybook.operators.joins import salted_join, splittable_join
from waybook.plans.listing import (
    GEOGRAPHY_INPUTS,
    SHIPMENT_INPUTS,
    localities,
    provinces,
    shipments,
)
from waybook.sources.tables import Source, Tables, open_tables

# Patterns that extract location features from a case- and accent-folded address.
FEATURE_PATTERNS = {
    "street": r"^\s*+\S++\s++(\D*[^\d\s])",
    "door": r"^\s*+\S++\s++(\D++\d+)",
    "postal_code": r"\bcp\s*+(\d+)",
}


def missing_province_prediction(
    spark: SparkSession, source: Source, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the province from the address, to locate shipments that the altered view drops.

    Trains on shipments with an unambiguous province shipped before `train_before` and scores all
    others that have an address. Each feature (street, street and number, postal code) predicts its
    most frequent province, and the most confident prediction is used. If no feature matches, falls
    back to the most frequent province overall.
    """
    tables = open_tables(spark, source, *SHIPMENT_INPUTS, *GEOGRAPHY_INPUTS)
    with_address_df = shipments(tables).filter("address IS NOT NULL")
    enriched_df = splittable_join(
        with_address_df, _get_unambiguous_provinces(tables), "locality_id", "left"
    )
    is_training = F.col("province_id").isNotNull() & (
        F.col("shipped_at") < utc_midnight(train_before)
    )

    training_df = enriched_df.filter(is_training)
    province_counts_df = (
        training_df.groupBy("province_id")
        .count()
        .orderBy(F.desc("count"), "province_id")
    )
    fallback = province_counts_df.select("province_id").limit(1).scalar()
    # Smooth the error rate with a pseudocount of one, so rare features get lower confidence.
    model_df = (
        _extract_address_features(training_df.groupBy("address", "province_id").count())
        .groupBy("clue", "kind", "province_id")
        .agg(F.sum("count").alias("seen"))
        .groupBy("clue", "kind")
        .agg(
            F.expr("min(struct(-seen, province_id)).province_id AS province_id"),
            F.expr("1 - max(seen) / (sum(seen) + 1) AS doubt"),
        )
    )

    scoring_df = enriched_df.filter(~is_training.eqNullSafe(True))
    predictions_df = (
        splittable_join(
            _extract_address_features(scoring_df.select("address").distinct()),
            model_df,
            ["clue", "kind"],
        )
        .groupBy("address")
        .agg(F.expr("min(struct(doubt, province_id)).province_id AS elected"))
    )
    return salted_join(
        scoring_df, predictions_df, "address", "left", left_like=with_address_df
    ).select(
        "order_id",
        "address",
        "shipped_at",
        "province_id",
        F.coalesce("elected", fallback).alias("predicted_province_id"),
    )


def _get_unambiguous_provinces(tables: Tables) -> DataFrame:
    """Return the province for each locality id that maps to exactly one."""
    unambiguous_df = (
        localities(tables)
        .join(provinces(tables), "province_id", "semi")
        .groupBy("locality_id")
        .agg(
            F.min("province_id").alias("province_id"),
            F.max("province_id").alias("greatest"),
        )
        .filter("province_id = greatest")
    )
    return unambiguous_df.drop("greatest")


def _extract_address_features(addresses_df: DataFrame) -> DataFrame:
    features = F.array(
        [
            F.regexp_extract("folded", pattern, 1)
            for pattern in FEATURE_PATTERNS.values()
        ]
    )
    return (
        addresses_df.withColumn("folded", fold_case_and_accents(F.col("address")))
        .select(*addresses_df.columns, F.posexplode(features).alias("kind", "clue"))
        .filter("clue <> ''")
    )
