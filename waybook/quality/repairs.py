"""Data cleaning jobs for the shipments table, run before building views on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.text import match_key
from waybook.operators.joins import broadcast_if_small, salted_join, splittable_join
from waybook.plans.listing import DESTINATION_INPUTS, SHIPMENT_KEY, SHIPMENT_INPUTS
from waybook.sources.scratch import OutputPath, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables

PROPOSAL_COLUMNS = (
    "order_id",
    "locality_id",
    "address",
    "proposed_locality_id",
    "votes",
    "all_votes",
)


def shipments_deduplicate(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Deduplicate shipments, keeping the first and last recorded times and the number of copies.

    Overwrites the `clean_shipments` table in `output` with the result.
    """
    shipments = open_tables(
        spark, source, *SHIPMENT_INPUTS, "shipments.recorded_at"
    ).shipments
    deduplicated = shipments.groupBy(*SHIPMENT_KEY).agg(
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count("*").alias("copies"),
    )
    clean_table = StoredTable(
        spark, resolve_output_path(spark, output, "clean_shipments")
    )
    clean_table.replace(deduplicated)
    return clean_table.read()


def missing_locality_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Propose a locality for each shipment that lacks a valid one.

    Picks the most frequent valid locality at the same address, breaking ties by smallest id. The
    ratio of `votes` to `all_votes` indicates the confidence of the proposal.
    """
    valid, invalid = _split_by_locality_validity(spark, source)
    proposals = splittable_join(
        invalid, _get_most_frequent_localities(valid), "address_key", "left"
    )
    return proposals.fillna(0, ["votes", "all_votes"]).select(*PROPOSAL_COLUMNS)


def wrong_locality_suspects(
    spark: SparkSession, source: Source, percent: int = 75
) -> DataFrame:
    """Find shipments whose locality exists but is probably incorrect.

    Joins keep these rows but attribute them to the wrong locality. A shipment is flagged if a
    single other locality accounts for at least `percent` of the valid shipments to its address.
    """
    valid, _ = _split_by_locality_validity(spark, source)
    dominant_localities = _get_most_frequent_localities(valid).filter(
        f"votes < all_votes AND votes * 100 >= all_votes * {percent:d}"
    )
    joined = salted_join(valid, dominant_localities, "address_key")
    return joined.filter("locality_id <> proposed_locality_id").select(
        *PROPOSAL_COLUMNS
    )


def _split_by_locality_validity(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Add `address_key` and split shipments into those with and without a valid locality."""
    tables = open_tables(spark, source, *DESTINATION_INPUTS, "localities.id")
    valid_ids = broadcast_if_small(tables.localities.selectExpr("id AS locality_id"))
    address_key = match_key("address").alias("address_key")
    keyed = tables.shipments.select("order_id", "locality_id", "address", address_key)
    return keyed.join(valid_ids, "locality_id", "semi"), keyed.join(
        valid_ids, "locality_id", "anti"
    )


def _get_most_frequent_localities(shipments: DataFrame) -> DataFrame:
    # Like null, an empty key never matches, but it avoids recomputing each key for a null check.
    counts = (
        shipments.fillna("", ["address_key"])
        .groupBy("address_key", "locality_id")
        .count()
    )
    return counts.groupBy("address_key").agg(
        F.expr("min(struct(-count, locality_id)).locality_id").alias(
            "proposed_locality_id"
        ),
        F.max("count").alias("votes"),
        F.sum("count").alias("all_votes"),
    )
