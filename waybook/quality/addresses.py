"""Standardize free-text addresses, inferring canonical spellings from the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.address import ADDRESS_PARTS, format_address, with_address_parts
from waybook.functions.text import fold_case_and_accents
from waybook.operators.frames import repartition_for_parallelism
from waybook.operators.joins import broadcast_if_few, salted_join, splittable_join
from waybook.operators.slips import find_typo_pairs
from waybook.plans.listing import DESTINATION_INPUTS
from waybook.sources.scratch import checkpoint
from waybook.sources.tables import Source, open_tables

# Minimum frequency ratio of a correction to its typo when there is no other evidence.
MAJORITY_RATIO = 3

BUILDING_KEY = ["place", "number"]

# Replaces a null locality id so that it can be used as a join key.
NULL_PLACE_SENTINEL = -(2**63)

# Words that stay lowercase within a street name.
PARTICLES = ("de", "del", "el", "la", "las", "los", "y")


def address_standardization(spark: SparkSession, source: Source) -> DataFrame:
    """Standardize each shipment's address, parsing it into components and correcting typos.

    `status` is "ok", "corrected" if the street or postal code was fixed, "missing", or "unparsed"
    if no street and number were found, in which case `standard_address` keeps the full text.
    """
    shipments = open_tables(spark, source, *DESTINATION_INPUTS).shipments
    return standardize_addresses(shipments.select("order_id", "locality_id", "address"))


def standardize_addresses(df: DataFrame) -> DataFrame:
    """Add the address parts, `standard_address` and `status` to rows with locality_id and address.

    Each distinct address is parsed once. House numbers are never corrected, since a typo is
    indistinguishable from a neighbouring address.
    """
    with_place = df.withColumn(
        "place", F.coalesce("locality_id", F.lit(NULL_PLACE_SENTINEL))
    )
    address_counts = with_place.groupBy("place", "address").agg(
        F.count("*").alias("uses")
    )
    parsed = with_address_parts(repartition_for_parallelism(address_counts))
    parsed = checkpoint(parsed.withColumn("street", F.lower("street")))

    status = (
        F.when(F.isnull("number"), F.when(F.isnotnull("tidy"), "unparsed"))
        .when(F.isnotnull("right_street") | F.isnotnull("right_code"), "corrected")
        .otherwise("ok")
    )
    street_fixes = _find_street_corrections(parsed)
    code_fixes = broadcast_if_few(_find_postal_code_corrections(parsed))
    with_fixes = salted_join(parsed, street_fixes, [*BUILDING_KEY, "street"], "left")
    with_fixes = splittable_join(
        with_fixes, code_fixes, ["place", "postal_code"], "left"
    )
    standardized = with_fixes.withColumns(
        {
            "status": status,
            "street": _capitalize(F.coalesce("right_street", "street")),
            "postal_code": F.coalesce("right_code", "postal_code"),
        }
    )
    standard_address = F.when(F.isnull("number"), F.col("tidy")).otherwise(
        format_address()
    )
    standardized = standardized.withColumn("standard_address", standard_address)
    standardized = standardized.select(
        "place", "address", *ADDRESS_PARTS, "standard_address", "status"
    )
    return salted_join(with_place, standardized, ["place", "address"], "left").select(
        *df.columns,
        *ADDRESS_PARTS,
        "standard_address",
        F.coalesce("status", F.lit("missing")).alias("status"),
    )


def _find_street_corrections(parsed: DataFrame) -> DataFrame:
    """Return `right_street` for each building whose street is a typo of a more frequent spelling.

    Transpositions and missing accents rarely produce another real name, so a much lower frequency
    is enough evidence. Insertions and deletions often do, so the correction must also occur at the
    same building. Substitutions do so most often, so the correction must be much more frequent at
    that building as well.
    """
    buildings = parsed.filter("street IS NOT NULL").groupBy(*BUILDING_KEY, "street")
    buildings = buildings.agg(F.sum("uses").alias("uses"))
    street_counts = checkpoint(
        parsed.groupBy("street").agg(F.sum("uses").alias("all_uses"))
    )
    unaccented = street_counts.select(
        fold_case_and_accents(F.col("street")), "street", F.lit("unaccented")
    )
    typo_pairs = find_typo_pairs(street_counts.select("street")).union(unaccented)
    correction_pairs = (
        typo_pairs.toDF("street", "right_street", "kind")
        .join(street_counts, "street")
        .join(street_counts.toDF("right_street", "right_all_uses"), "right_street")
        .filter("right_all_uses > all_uses")
    )
    candidates = splittable_join(
        buildings, broadcast_if_few(correction_pairs), "street"
    )

    correction_counts = buildings.selectExpr(
        *BUILDING_KEY, "street AS right_street", "uses AS right_uses"
    )
    is_much_rarer = F.col("all_uses") * MAJORITY_RATIO <= F.col("right_all_uses")
    is_typo = (
        F.when(F.col("kind").isin("swapped", "unaccented") & is_much_rarer, True)
        .when(
            F.col("kind") == "replaced",
            is_much_rarer & F.expr(f"uses * {MAJORITY_RATIO} <= right_uses"),
        )
        .otherwise(F.col("uses") <= F.col("right_uses"))
    )
    best_correction = F.max(F.struct("right_uses", "right_all_uses", "right_street"))[
        "right_street"
    ]
    return (
        candidates.join(correction_counts, [*BUILDING_KEY, "right_street"], "left")
        .filter(is_typo)
        .groupBy(*BUILDING_KEY, "street")
        .agg(best_correction.alias("right_street"))
    )


def _find_postal_code_corrections(parsed: DataFrame) -> DataFrame:
    """Map much rarer typos of a locality's most frequent postal code to that code (`right_code`)."""
    codes = parsed.filter(
        F.isnotnull("postal_code") & (F.col("place") != NULL_PLACE_SENTINEL)
    )
    codes = codes.groupBy("place", "postal_code").agg(F.sum("uses").alias("uses"))
    typo_pairs = find_typo_pairs(codes.select("postal_code").distinct())
    most_frequent = F.expr(
        "max(struct(uses AS right_uses, postal_code AS right_code)) AS commonest"
    )
    candidates = (
        codes.groupBy("place")
        .agg(most_frequent)
        .select("place", "commonest.*")
        .join(typo_pairs.toDF("postal_code", "right_code", "kind"), "right_code")
    )
    corrections = codes.join(candidates, ["place", "postal_code"]).filter(
        F.col("right_uses") >= F.col("uses") * MAJORITY_RATIO
    )
    return corrections.select("place", "postal_code", "right_code")


def _capitalize(street: Column) -> Column:
    name = F.initcap(street)
    for particle in PARTICLES:
        name = F.replace(name, F.lit(f" {particle.title()} "), F.lit(f" {particle} "))
    return name
