"""Files for readers outside Spark. Each export lists its current ones in `current_files.txt`."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.times import utc_day
from waybook.operators.joins import broadcast_if_small
from waybook.operators.ordering import add_group_row_number
from waybook.plans.listing import (
    GEO_LISTING_COLUMNS,
    GEO_LISTING_INPUTS,
    LISTING_COLUMNS,
    LISTING_INPUTS,
    geo_listing,
    listing,
)
from waybook.sources.scratch import OutputPath, checkpoint, resolve_output_path
from waybook.sources.stored import ExportTable, FileFormat
from waybook.sources.tables import Source, Tables, open_tables

# RFC 4180 quoting. Null is an empty field, and an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# CSV files with multiline values are not splittable, so keep them small.
_CSV_WRITE_OPTIONS = {
    "nullValue": "",
    "emptyValue": '""',
    "maxRecordsPerFile": 1_000_000,
}
# The reader parses any string equal to nullValue as null, so use a sentinel that never occurs.
_CSV_READ_OPTIONS = {
    "nullValue": uuid.uuid4().hex,
    "multiLine": True,
    "mode": "FAILFAST",
}

LOSSLESS_CSV = FileFormat(
    "csv", _CSV_DIALECT | _CSV_WRITE_OPTIONS, _CSV_DIALECT | _CSV_READ_OPTIONS
)
JSON_LINES = FileFormat("json", {"ignoreNullFields": False}, {"mode": "FAILFAST"})

MANIFEST_KEY = ["locality_id", "ship_date"]
STOP_FIELDS = ("address", "surnames", "given_names", "order_id")


class ProvinceExport:
    """An export of the geographic listing at `path`, partitioned by province."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = ExportTable(spark, path)

    def write(self, tables: Tables, province_id: int | None = None) -> None:
        """Export all provinces, or overwrite only the partition for `province_id`."""
        if province_id is not None:
            province_localities = tables.localities.filter(
                F.col("province_id") == province_id
            )
            locality_ids = broadcast_if_small(
                province_localities.selectExpr("id AS locality_id")
            )
            province_shipments = tables.shipments.join(
                locality_ids, "locality_id", "semi"
            )
            tables = tables.using(
                localities=province_localities, shipments=province_shipments
            )
        # Range partitioning limits the folders per task; salting spreads large provinces over tasks.
        salt = F.xxhash64("order_id", "address", F.spark_partition_id())
        df = geo_listing(tables).withColumn("salt", salt)
        df = df.repartitionByRange("province_id", "salt")
        df = df.select("province_id", *GEO_LISTING_COLUMNS)
        self.stored.replace_partitions(
            df, "province_id", only=self._partition(province_id)
        )

    def read(self, province_id: int | None = None) -> DataFrame:
        return self.stored.read(self.stored.folders(self._partition(province_id)))

    def province_ids(self) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in self.stored.partitions)

    @staticmethod
    def _partition(province_id: int | None) -> str | None:
        return None if province_id is None else f"province_id={province_id}"


def listing_export_by_province(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    province_id: int | None = None,
) -> DataFrame:
    """Export the geographic listing so that each province can be read or overwritten separately.

    With `province_id`, only that province is exported. Otherwise all provinces are exported and the
    first is then re-exported, so the result also shows that a partition overwrite neither adds nor
    loses rows. The table is written to `listing_by_province` under `output`.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS)
    export = ProvinceExport(
        spark, resolve_output_path(spark, output, "listing_by_province")
    )
    if province_id is None:
        export.write(tables)
        province_id = min(export.province_ids(), default=None)
    if province_id is not None:
        export.write(tables, province_id)
    return export.read()


def high_cost_csv_export(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    threshold: Amount = HIGH_COST,
) -> DataFrame:
    """Export the high-cost report as lossless CSV and read it back.

    Once fully written, the files replace the previous `high_cost_csv` export under `output`.
    """
    tables = open_tables(spark, source, *LISTING_INPUTS)
    export = ExportTable(
        spark, resolve_output_path(spark, output, "high_cost_csv"), LOSSLESS_CSV
    )
    export.replace(
        listing(tables).filter(is_high_cost(threshold)).select(*LISTING_COLUMNS)
    )
    return export.read()


def locality_daily_manifests(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Write one JSON delivery manifest per locality and UTC day, with its stops in address order.

    Manifests are written as JSON Lines to `manifests` under `output`. Each one is a single row that
    must fit in one task's memory; `locality_manifest_pages` has no such limit.
    """
    export = ExportTable(
        spark, resolve_output_path(spark, output, "manifests"), JSON_LINES
    )
    export.replace(_build_manifests(_load_stops(spark, source), MANIFEST_KEY))
    return export.read()


def locality_manifest_pages(
    spark: SparkSession, source: Source, output: OutputPath = None, page_size: int = 40
) -> DataFrame:
    """Write the delivery manifests in pages of up to `page_size` stops, regardless of daily volume.

    Pages are written as JSON Lines to `manifest_pages` under `output`.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    stops = checkpoint(_load_stops(spark, source))
    paged_stops = add_group_row_number(
        stops, MANIFEST_KEY, [F.asc(field) for field in STOP_FIELDS]
    ).selectExpr(
        "*",
        f"(position - 1) DIV {page_size:d} + 1 AS page_no",
        f"(group_size - 1) DIV {page_size:d} + 1 AS page_count",
    )
    export = ExportTable(
        spark, resolve_output_path(spark, output, "manifest_pages"), JSON_LINES
    )
    export.replace(
        _build_manifests(paged_stops, [*MANIFEST_KEY, "page_no", "page_count"])
    )
    return export.read()


def _build_manifests(stops: DataFrame, group_columns: list[str]) -> DataFrame:
    return stops.groupBy(group_columns).agg(
        F.count("*").alias("stop_count"),
        F.sort_array(F.collect_list(F.struct(*STOP_FIELDS))).alias("stops"),
    )


def _load_stops(spark: SparkSession, source: Source) -> DataFrame:
    required_columns = (
        *LISTING_INPUTS,
        "shipments.locality_id",
        "shipments.shipped_at",
    )
    stops = listing(open_tables(spark, source, *required_columns)).filter(
        "locality_id IS NOT NULL AND shipped_at IS NOT NULL"
    )
    return stops.select(
        "locality_id", utc_day("shipped_at").alias("ship_date"), *STOP_FIELDS
    )
