"""Data quality audits for the five base tables, which have no key constraints."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.functions.names import quoted
from waybook.operators.frames import union_by_name
from waybook.plans.listing import GEO_LISTING_INPUTS
from waybook.sources.tables import Source, open_tables


class ForeignKey(NamedTuple):
    """A column of the `child` table that references `id` in the `parent` table."""

    child: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("sales_orders", "customer_id", "customers"),
    ForeignKey("shipments", "order_id", "sales_orders"),
    ForeignKey("shipments", "locality_id", "localities"),
    ForeignKey("localities", "province_id", "provinces"),
)
FOREIGN_KEY_INPUTS = tuple(
    name for fk in FOREIGN_KEYS for name in (fk.name, f"{fk.parent}.id")
)


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Validate that the view's source columns exist, and profile them with one scan per table."""
    tables = open_tables(spark, source, *GEO_LISTING_INPUTS).by_name()
    inputs = [name.split(".") for name in GEO_LISTING_INPUTS]
    return union_by_name(
        _profile_columns(
            table,
            df,
            [column for input_table, column in inputs if input_table == table],
        )
        for table, df in tables.items()
    )


def _profile_columns(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def build_metrics_sql(column: str) -> str:
        is_string = dtypes[column].startswith("string")
        blank_count = f"count_if(trim({column}) = '')" if is_string else "NULL"
        max_length = f"max(length({column}))" if is_string else "NULL"
        return f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            count(DISTINCT {column}) AS distinct_count,
            CAST({blank_count} AS BIGINT) AS blank_count,
            CAST({max_length} AS INT) AS max_length)"""

    return df.agg(
        F.array(*(F.expr(build_metrics_sql(name)) for name in columns)).alias("profile")
    ).select(F.inline("profile"))


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids that cause fan-out in the listing, and count the rows referencing each.

    `versions` is the number of distinct rows with that id, so 1 means exact duplicates.
    """
    tables = open_tables(spark, source, *FOREIGN_KEY_INPUTS).by_name()

    def audit(fk: ForeignKey) -> DataFrame:
        parent = tables[fk.parent]
        non_key_names = [name for name in parent.columns if name.lower() != "id"]
        value_cols = [
            F.col(quoted(name)).alias(f"value_{i}")
            for i, name in enumerate(non_key_names)
        ]
        duplicate_keys = (
            parent.filter("id IS NOT NULL")
            .groupBy("id", *value_cols)
            .count()
            .groupBy("id")
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
            .filter("row_count > 1")
        )
        reference_counts = (
            tables[fk.child].groupBy(F.col(fk.column).alias("id")).count()
        )
        return duplicate_keys.join(reference_counts, "id", "left").selectExpr(
            f"'{fk.parent}' AS table_name",
            "id",
            "row_count",
            "versions",
            "zeroifnull(count) AS referring_rows",
        )

    return union_by_name(map(audit, FOREIGN_KEYS))


def join_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many rows each of the view's four joins drops or duplicates.

    Both sides are counted per key, so the audited join is never executed.
    """
    tables = open_tables(spark, source, *FOREIGN_KEY_INPUTS).by_name()
    # Each metric is a filtered sum over the keys, defined as (value expression, predicate).
    metrics = {
        "child_rows": ("children", "true"),
        "null_keys": ("children", "key IS NULL"),
        "dangling": ("children", "key IS NOT NULL AND parents = 0"),
        "matched_once": ("children", "key IS NOT NULL AND parents = 1"),
        "matched_many": ("children", "key IS NOT NULL AND parents > 1"),
        "joined_rows": ("children * parents", "key IS NOT NULL"),
        "unused_parents": ("parents", "key IS NULL OR children = 0"),
    }
    agg_exprs = [
        f"zeroifnull(sum({value_expr}) FILTER (WHERE {predicate})) AS {name}"
        for name, (value_expr, predicate) in metrics.items()
    ]

    def audit(fk: ForeignKey) -> DataFrame:
        children = tables[fk.child].selectExpr(f"{fk.column} AS key", "true AS child")
        parents = tables[fk.parent].selectExpr("id AS key", "true AS parent")
        return (
            union_by_name([children, parents])
            .groupBy("key")
            .agg(F.count("child").alias("children"), F.count("parent").alias("parents"))
            .selectExpr(f"'{fk.name}' AS link", *agg_exprs)
        )

    return union_by_name(map(audit, FOREIGN_KEYS))
