"""Input table sources and validation of the columns a job requires."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybook.errors import InvalidViewError, MissingColumnError, MissingTableError
from waybook.functions.names import quoted, quote_qualified_name
from waybook.operators.frames import run_concurrently
from waybook.sources.files import qualify_path

SCHEMAS = {
    "customers": "id BIGINT, given_names STRING, surnames STRING",
    "sales_orders": "id BIGINT, customer_id BIGINT, cost DECIMAL(19,4), ordered_at TIMESTAMP",
    "shipments": (
        "order_id BIGINT, locality_id BIGINT, address STRING, "
        "shipped_at TIMESTAMP, recorded_at TIMESTAMP"
    ),
    "localities": "id BIGINT, name STRING, province_id BIGINT",
    "provinces": "id BIGINT, name STRING",
    "order_changes": (
        "change_id BIGINT, order_id BIGINT, op STRING, customer_id BIGINT, "
        "cost DECIMAL(19,4), ordered_at TIMESTAMP, changed_at TIMESTAMP"
    ),
    "shipment_extract": "file_name STRING, line_no BIGINT, raw_line STRING",
}


@dataclass(frozen=True)
class Folder:
    """Tables stored at `<path>/<table>.parquet`, each a Parquet file or directory."""

    path: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{table}.parquet")

    def stream(
        self, spark: SparkSession, table: str, options: dict[str, str]
    ) -> DataFrame:
        # An explicit schema reads missing columns as nulls, so validate the existing files first.
        schema = StructType.fromDDL(SCHEMAS[table])
        try:
            require_columns(self.read(spark, table), table, schema.names)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # The streaming file source accepts a single file only as a glob pattern.
        pattern = f"{self.path}/{{{table}.parquet}}"
        return spark.readStream.schema(schema).options(**options).parquet(pattern)

    def lasting_name(self, spark: SparkSession, table: str) -> str:
        return f"parquet.{quoted(qualify_path(spark, f'{self.path}/{table}.parquet'))}"


@dataclass(frozen=True)
class Database:
    """Tables registered in a database of the session's catalog."""

    name: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.lasting_name(spark, table))

    def stream(
        self, spark: SparkSession, table: str, options: dict[str, str]
    ) -> DataFrame:
        return spark.readStream.options(**options).table(
            self.lasting_name(spark, table)
        )

    def lasting_name(self, spark: SparkSession, table: str) -> str:
        return quote_qualified_name(f"{self.name}.{table}")


@dataclass(frozen=True)
class DataFrameSource:
    """Tables supplied by the caller as DataFrames, from any source that Spark can read."""

    frames: Mapping[str, DataFrame]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.frames:
            raise MissingTableError("the mapping of DataFrames", table)
        return self.frames[table]

    def stream(
        self, spark: SparkSession, table: str, options: dict[str, str]
    ) -> DataFrame:
        """Return the supplied DataFrame, which must already be streaming. Ignores `options`."""
        return self.read(spark, table)

    def lasting_name(self, spark: SparkSession, table: str) -> str:
        raise InvalidViewError(
            f"{table} is a DataFrame, which no later session could find"
        )


@dataclass(frozen=True)
class OverlaySource:
    """A source that overrides selected tables of `base` with the Parquet folders in `paths`."""

    base: "Folder | Database | Frames | Overlay"
    paths: Mapping[str, str]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.paths:
            return self.base.read(spark, table)
        return spark.read.parquet(self.paths[table])

    def lasting_name(self, spark: SparkSession, table: str) -> str:
        if table not in self.paths:
            return self.base.lasting_name(spark, table)
        return f"parquet.{quoted(qualify_path(spark, self.paths[table]))}"


Source = (
    str
    | os.PathLike
    | Mapping[str, DataFrame]
    | Folder
    | Database
    | DataFrameSource
    | OverlaySource
)


def as_source(source: Source) -> Folder | Database | DataFrameSource | OverlaySource:
    """Convert a path to a `Folder` and a mapping to a `DataFrameSource`."""
    if isinstance(source, str | os.PathLike):
        return Folder(os.fspath(source))
    if isinstance(source, Mapping):
        return DataFrameSource(source)
    return source


@dataclass(frozen=True)
class Tables:
    """A job's input DataFrames. Tables that were not opened are None."""

    customers: DataFrame | None = None
    sales_orders: DataFrame | None = None
    shipments: DataFrame | None = None
    localities: DataFrame | None = None
    provinces: DataFrame | None = None
    order_changes: DataFrame | None = None
    shipment_extract: DataFrame | None = None

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        return replace(self, **overrides)

    def by_name(self) -> dict[str, DataFrame]:
        return {table: df for table, df in vars(self).items() if df is not None}


def open_tables(spark: SparkSession, source: Source, *required_columns: str) -> Tables:
    """Open the tables in `required_columns` ("table.column"), raising if a column is missing.

    Extra columns are retained and nothing is cast, which preserves predicate pushdown.
    """
    source = as_source(source)
    columns_by_table: dict[str, list[str]] = {}
    for qualified_name in required_columns:
        table, column = qualified_name.split(".")
        columns_by_table.setdefault(table, []).append(column)

    def open_table(table: str) -> DataFrame:
        try:
            df = source.read(spark, table)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise MissingTableError(source, table) from error
            raise
        return require_columns(df, table, columns_by_table[table])

    # Parquet schema inference runs a small job per table, so open the tables concurrently.
    dfs = run_concurrently(
        spark, *(partial(open_table, table) for table in columns_by_table)
    )
    return Tables(**dict(zip(columns_by_table, dfs)))


def require_columns(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Return `df`, or raise an error that names the table and its missing columns."""
    present = {column.lower() for column in df.columns}
    missing = [column for column in dict.fromkeys(columns) if column not in present]
    if missing:
        raise MissingColumnError(f"table {table} has no column {', '.join(missing)}")
    return df
