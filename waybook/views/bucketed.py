"""A bucketed table layout for reading the listing without a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from waybook.errors import ViewExistsError
from waybook.functions.names import quote_qualified_name, unique_name
from waybook.operators.frames import get_shuffle_partitions
from waybook.operators.salting import find_hot_keys, with_salts
from waybook.plans.listing import (
    LISTING_COLUMNS,
    LISTING_INPUTS,
    join_customer_orders,
    orders,
    shipments,
)
from waybook.sources.files import qualify_path
from waybook.sources.scratch import OutputPath, resolve_output_path
from waybook.sources.tables import Source, open_tables
from waybook.views.stores import CatalogViewStore

BUCKET_KEYS = ["order_id", "salt"]


def listing_from_buckets(
    spark: SparkSession,
    source: Source,
    view_name: str | None = None,
    output: OutputPath = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write both sides of the listing's large join as bucketed tables behind a catalog view.

    The shuffle happens once at write time instead of on every read. Hot order IDs are salted across
    buckets, since Spark cannot split a bucket later. The view is a snapshot of the source tables.
    Without `view_name`, the view and both tables are dropped from the catalog after planning.
    """
    view_store = CatalogViewStore(spark)
    name = view_name or unique_name("bucketed_listing")
    if spark.catalog.tableExists(quote_qualified_name(name)):
        raise ViewExistsError(f"the name {name} is taken")
    tables = open_tables(spark, source, *LISTING_INPUTS)
    folder = qualify_path(spark, resolve_output_path(spark, output, "buckets"))
    buckets = buckets or get_shuffle_partitions(spark)

    hot_keys = find_hot_keys(["order_id"], shipments(tables), orders(tables))
    salted_dfs = with_salts(
        shipments(tables), join_customer_orders(tables), ["order_id"], hot_keys
    )
    bucketed_tables = [
        unique_name("bucketed_shipments"),
        unique_name("bucketed_orders"),
    ]
    for table, df in zip(bucketed_tables, salted_dfs):
        output_columns = [column for column in LISTING_COLUMNS if column in df.columns]
        # Repartition by the bucket keys to write a single file per bucket.
        writer = (
            df.select(*BUCKET_KEYS, *output_columns)
            .repartition(buckets, *BUCKET_KEYS)
            .write
        )
        writer = writer.bucketBy(buckets, BUCKET_KEYS).sortBy(BUCKET_KEYS)
        writer.saveAsTable(table, "parquet", path=f"{folder}/{table}")

    join_clause = f"{' JOIN '.join(bucketed_tables)} USING ({', '.join(BUCKET_KEYS)})"
    view_store.create(name, f"SELECT {', '.join(LISTING_COLUMNS)} FROM {join_clause}")
    result = view_store.read(name)
    if view_name is None:
        view_store.drop(name)
        for table in bucketed_tables:
            spark.sql(f"DROP TABLE {table}")
    return result
