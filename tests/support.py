"""Helpers for comparing results and building small tables."""

import itertools
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybook.jobs import load_reference_sql
from waybook.operators import joins
from waybook.sources.files import Journal
from waybook.sources.tables import SCHEMAS


def sample_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table. Decimals and timestamps may be strings; trailing nulls are optional."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def cast_value(value, field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(value)
        return (
            parse_utc(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    records = [
        {f.name: cast_value(value, f) for value, f in zip(row, schema)} for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def append_tables(folder: Path, **tables: list[tuple] | pa.Table) -> Path:
    """Append one Parquet file to each of the named tables in `folder`."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, SCHEMAS[table_name])
        )
        pq.write_table(arrow_table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"part-{len(os.listdir(table_dir)):04d}.parquet"
        )
    return folder


def run_sql(folder: Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in `folder` and any `extra_tables`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        for table_name, arrow_table in extra_tables.items():
            connection.register(table_name, arrow_table)
        return pa.table(connection.sql(sql))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return a Counter mapping each row, as a tuple, to its number of occurrences."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(map(_to_hashable, column.to_pylist()) for column in arrow_table.columns))
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], []), "(unexpected, missing)"


def assert_matches_sql(job, result: DataFrame, folder: Path) -> None:
    """Assert that column names, types and rows match the job's reference SQL run on `folder`."""
    actual = result.toArrow()
    expected = run_sql(folder, load_reference_sql(job))
    assert actual.column_names == expected.column_names
    with duckdb.connect() as connection:
        assert (
            connection.from_arrow(actual).types == connection.from_arrow(expected).types
        )
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Override Spark session configuration for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planning_as_if_large(spark: SparkSession):
    """Force large-table plans: salted keys, no size-based broadcasts, no partition coalescing."""
    large_table_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    size_threshold_patch = mock.patch.multiple(
        joins, TINY_TABLE_BYTES=-1, MAX_BROADCAST_ROWS=-1
    )
    with settings(spark, large_table_conf), size_threshold_patch:
        yield


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final plan chosen by adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in str(leaf)
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_all_steps():
    """Capture the physical plan of every DataFrame written or checkpointed within the block."""
    plans = []
    original_write = ClassicDataFrame.write.fget
    original_checkpoint = ClassicDataFrame.checkpoint

    def capture_plan(method):
        def wrapper(df):
            plans.append(physical_plan(df))
            return method(df)

        return wrapper

    patches = {
        "write": property(capture_plan(original_write)),
        "checkpoint": capture_plan(original_checkpoint),
    }
    with mock.patch.multiple(ClassicDataFrame, **patches):
        yield plans


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at_commit(number: int):
    """Crash the enclosed job when write `number` (1-based) is on disk but not yet committed."""
    original_write = Journal.write
    call_counter = itertools.count(1)

    def write_or_crash(journal, record):
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        original_write(journal, record)

    with mock.patch.object(Journal, "write", write_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
