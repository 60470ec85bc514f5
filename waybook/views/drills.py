"""Scenarios that exercise the view as temporary base tables are created, updated and deleted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.errors import MissingTableError
from waybook.functions.money import HIGH_COST, Amount
from waybook.functions.times import utc_midnight
from waybook.operators.frames import union_by_name
from waybook.plans.changes import CHANGE_INPUTS, apply_order_changes
from waybook.plans.listing import GEO_LISTING_INPUTS, LISTING_INPUTS
from waybook.sources.scratch import checkpoint, resolve_output_path, working_folder
from waybook.sources.tables import OverlaySource, Source, as_source, open_tables
from waybook.views.command import run_view_command, build_view_parser
from waybook.views.shipment_view import GEO_LISTING_VIEW, LISTING, ShipmentView
from waybook.views.stores import FolderViewStore

# Steps of the dependency scenario: (statement, tables to create just before running it).
DEPENDENCY_STEPS = (
    ("create", ("customers", "sales_orders")),
    ("create", ("shipments",)),
    ("select", ()),
    ("alter", ("provinces",)),
    ("alter", ("localities",)),
)


def view_follows_base_tables(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Count the view's rows per province before and after appending to its shipments table.

    The view is defined once, over a temporary copy of the shipments recorded before `cutoff`, and
    is queried with plain SQL.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS, "shipments.recorded_at")
    initial_df, incremental_df = _split_by_arrival(tables.shipments, cutoff)
    count_query = "SELECT province, count(*) AS {} FROM {} GROUP BY province"
    with working_folder(spark) as folder:
        paths = {"shipments": f"{folder}/shipments"}
        initial_df.write.parquet(paths["shipments"])
        with ShipmentView(
            spark, OverlaySource(as_source(source), paths), live=True
        ) as view:
            view.create(GEO_LISTING_VIEW)
            before_df = checkpoint(
                spark.sql(count_query.format("rows_before", view.name))
            )
            incremental_df.write.mode("append").parquet(paths["shipments"])
            after_df = checkpoint(
                spark.sql(count_query.format("rows_after", view.name))
            )
    return (
        union_by_name([before_df, after_df])
        .groupBy("province")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
    )


def view_plain_sql_readers(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 1, 1),
    threshold: Amount = HIGH_COST,
) -> DataFrame:
    """Run the same high-cost SQL query against a view, updating its base tables between reads.

    Read 1 sees the shipments recorded before `cutoff`, read 2 sees all shipments, and read 3 also
    sees the order changes. The view is defined once, and the reader never issues a refresh.
    """
    tables = open_tables(
        spark, source, *LISTING_INPUTS, "shipments.recorded_at", *CHANGE_INPUTS
    )
    initial_df, incremental_df = _split_by_arrival(tables.shipments, cutoff)
    orders = tables.sales_orders.select("id", "customer_id", "cost")
    with working_folder(spark) as folder:
        paths = {table: f"{folder}/{table}" for table in ("shipments", "sales_orders")}
        initial_df.write.parquet(paths["shipments"])
        orders.write.parquet(paths["sales_orders"])
        overlay_source = OverlaySource(as_source(source), paths)
        with ShipmentView(
            spark, overlay_source, needed=LISTING_INPUTS, live=True
        ) as view:
            view.create(LISTING)
            query = f"SELECT * FROM {view.name} WHERE cost > {threshold}"
            snapshots = [checkpoint(spark.sql(query))]
            incremental_df.write.mode("append").parquet(paths["shipments"])
            snapshots.append(checkpoint(spark.sql(query)))
            updated_orders = apply_order_changes(orders, tables.order_changes)
            updated_orders.write.mode("overwrite").parquet(paths["sales_orders"])
            snapshots.append(checkpoint(spark.sql(query)))
    return union_by_name(
        df.select(F.lit(read_number).alias("reading_no"), "*")
        for read_number, df in enumerate(snapshots, start=1)
    )


def view_table_dependencies(
    spark: SparkSession, source: Source, threshold: Amount = HIGH_COST
) -> DataFrame:
    """Run the `view` command as base tables are added, then delete them and drop the view.

    Return one row per statement with the missing table, if any, and the view's resulting state and
    row count (high-cost rows only for the select). This shows that failed statements have no effect.
    """
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS).by_name()
    store = resolve_output_path(spark, None, "views")
    name = "listing"
    steps = []

    def run_statement(statement: str, folder: str) -> None:
        argv = [
            statement,
            name,
            "--store",
            store,
            "--source",
            folder,
            f"--above={threshold}",
        ]
        try:
            df, missing_table = (
                run_view_command(spark, build_view_parser().parse_args(argv)),
                None,
            )
        except MissingTableError as error:
            df, missing_table = None, error.table
        exists = FolderViewStore(spark, store).exists(name)
        if exists and df is None:
            df = FolderViewStore(spark, store).read(name)
        steps.append(
            (len(steps) + 1, missing_table, exists, df.count() if exists else None)
        )

    with working_folder(spark) as folder:
        for statement, new_tables in DEPENDENCY_STEPS:
            for table in new_tables:
                tables[table].write.parquet(f"{folder}/{table}.parquet")
            run_statement(statement, folder)
    run_statement("drop", folder)
    schema = "step INT, missing_table STRING, view_exists BOOLEAN, row_count BIGINT"
    return spark.createDataFrame(steps, schema)


def _split_by_arrival(
    shipments: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split shipments into those recorded before `cutoff` and the rest, including null times."""
    before_cutoff = F.col("recorded_at") < utc_midnight(cutoff)
    return shipments.filter(before_cutoff), shipments.filter(
        ~before_cutoff | F.isnull("recorded_at")
    )
