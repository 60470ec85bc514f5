"""Run the shipment view through its lifecycle and record the state after each step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.errors import ViewError
from waybook.functions.money import HIGH_COST, Amount
from waybook.operators.frames import union_by_name
from waybook.sources.scratch import OutputPath, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source
from waybook.views.shipment_view import (
    GEO_LISTING_VIEW,
    LISTING,
    ShipmentView,
    ViewDefinition,
)
from waybook.views.stores import FolderViewStore, StoreLocation

NEXT_STATEMENT = {None: "create", "create": "alter", "alter": "drop", "drop": "create"}


def shipment_view_script(
    spark: SparkSession,
    source: Source,
    view_name: str | None = None,
    store: StoreLocation = None,
    threshold: Amount = HIGH_COST,
    output: OutputPath = None,
) -> DataFrame:
    """Create the view, report its high-cost rows, alter it to add geography, and drop it.

    The report is written to the table `high_cost_shipments` in `output` before the alter. Return
    one row per statement, with the column names and row count immediately after it ran.
    """
    report = StoredTable(
        spark, resolve_output_path(spark, output, "high_cost_shipments")
    )
    steps = []

    def record_step(statement: str, df: DataFrame | None) -> None:
        column_names = None if df is None else ",".join(df.columns)
        steps.append(
            _build_row_count_df(spark, df).select(
                F.lit(len(steps) + 1).alias("step"),
                F.lit(statement).alias("statement"),
                F.lit(view.exists()).alias("view_exists"),
                F.lit(column_names).cast("string").alias("column_names"),
                "row_count",
            )
        )

    with ShipmentView(spark, source, view_name, store) as view:
        view.create(LISTING)
        record_step("create", view.read())
        report.replace(view.high_cost(threshold))
        record_step("select", report.read())
        view.alter(GEO_LISTING_VIEW)
        record_step("alter", view.read())
        view.drop()
        record_step("drop", None)
    return union_by_name(steps)


def view_drop(
    spark: SparkSession, source: Source, view_name: str | None = None
) -> DataFrame:
    """Drop the published view and show that it is removed while its base tables remain intact."""
    with ShipmentView(spark, source, view_name) as view:
        view.create(GEO_LISTING_VIEW)
        names = {table: view.table_view(table) for table in view.tables.by_name()}
        names["view"] = view.name
        existed_before = {
            label: spark.catalog.tableExists(name) for label, name in names.items()
        }
        view.drop()
        exists_after = {
            label: spark.catalog.tableExists(name) for label, name in names.items()
        }
        return union_by_name(
            _build_row_count_df(
                spark, spark.table(name) if exists_after[label] else None
            ).select(
                F.lit(label).alias("object_name"),
                F.lit(existed_before[label]).alias("existed_before"),
                F.lit(exists_after[label]).alias("exists_after"),
                F.col("row_count").alias("rows_after"),
            )
            for label, name in names.items()
        )


def view_lifecycle_errors(
    spark: SparkSession, source: Source, store: StoreLocation = None
) -> DataFrame:
    """Run valid and invalid statements on a throwaway view to show which the store rejects.

    Each row has a statement's outcome and the view's resulting row count, which shows that
    rejected statements have no effect.
    """
    with ShipmentView(spark, source, store=store) as view:
        operations = [
            view.read,
            lambda: view.alter(GEO_LISTING_VIEW),
            view.drop,
            lambda: view.create(LISTING),
            lambda: view.create(GEO_LISTING_VIEW),
            lambda: view.alter(
                ViewDefinition("SELECT no_such_column FROM {shipments}")
            ),
            lambda: view.alter(GEO_LISTING_VIEW),
            view.drop,
            view.drop,
        ]
        steps = []
        for step, operation in enumerate(operations, start=1):
            try:
                operation()
                outcome = "ok"
            except ViewError as error:
                outcome = error.outcome
            count_df = _build_row_count_df(
                spark, view.read() if view.exists() else None
            )
            steps.append(
                count_df.select(
                    F.lit(step).alias("step"), F.lit(outcome).alias("outcome"), "*"
                )
            )
    return union_by_name(steps)


def run_next_statement(
    spark: SparkSession, source: Source, folder: str, view_name: str
) -> str:
    """Run and return the next statement (create, alter or drop) for the view stored in `folder`."""
    statement = NEXT_STATEMENT[FolderViewStore(spark, folder).last_statement(view_name)]
    if statement == "drop":
        FolderViewStore(spark, folder).drop(view_name)
    elif statement == "alter":
        ShipmentView(spark, source, view_name, folder).alter(GEO_LISTING_VIEW)
    else:
        ShipmentView(spark, source, view_name, folder, LISTING.needed).create(LISTING)
    return statement


def view_survives_restart(
    spark: SparkSession,
    source: Source,
    view_name: str = "shipment_listing",
    output: OutputPath = None,
) -> DataFrame:
    """Run each statement on a persistent view in its own session, then read it from another.

    The view is stored in `output`. After an interruption, the same call resumes with the remaining
    statements.
    """
    folder = resolve_output_path(spark, output, "views")
    steps, statement = [], None
    while statement != "drop":
        statement = run_next_statement(spark.newSession(), source, folder, view_name)
        view_store = FolderViewStore(spark.newSession(), folder)
        view_exists = view_store.exists(view_name)
        df = view_store.read(view_name) if view_exists else None
        steps.append(
            _build_single_row_df(spark).select(
                F.lit(statement).alias("statement"),
                F.lit(view_exists).alias("view_exists"),
                F.lit(len(df.columns) if view_exists else None)
                .cast("int")
                .alias("column_count"),
                F.lit(df.count() if view_exists else None)
                .cast("bigint")
                .alias("row_count"),
            )
        )
    return union_by_name(steps)


def _build_row_count_df(spark: SparkSession, df: DataFrame | None) -> DataFrame:
    """Return a single-row DataFrame with `row_count`, which is null if `df` is None.

    The count is evaluated lazily, so Spark can reuse work across identical counts.
    """
    if df is None:
        return _build_single_row_df(spark).selectExpr(
            "CAST(NULL AS BIGINT) AS row_count"
        )
    return df.selectExpr("count(*) AS row_count")


def _build_single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
