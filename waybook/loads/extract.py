"""Load the pipe-delimited shipment extracts sent by depots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybook.operators.frames import union_by_name
from waybook.sources.scratch import OutputPath, checkpoint, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, open_tables

# Line layout: the field order and the formats of ids and UTC timestamps.
FIELDS = ("order_id", "locality_id", "address", "shipped_at")
HEADER = "|".join(FIELDS)
ID_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

LINE_KEY = ["file_name", "line_no"]
EXTRACT_INPUTS = tuple(
    f"shipment_extract.{column}" for column in (*LINE_KEY, "raw_line")
)


def shipment_extract_load(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Load valid extract lines into a typed table and quarantine invalid ones with their raw text.

    The `extract/shipments` and `extract/quarantine` tables under `output` each receive only lines
    they do not already contain, so the load is idempotent and safe to rerun after an interruption.
    Returns all rows loaded so far.
    """
    parsed = checkpoint(
        parse_lines(open_tables(spark, source, *EXTRACT_INPUTS).shipment_extract)
    )
    folder = resolve_output_path(spark, output, "extract")
    shipments = StoredTable(spark, f"{folder}/shipments")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    valid_lines = parsed.filter("status = 'ok'")
    invalid_lines = parsed.filter("status <> 'ok'")
    _append_new_lines(shipments, valid_lines.select(*LINE_KEY, *FIELDS))
    _append_new_lines(quarantine, invalid_lines.select(*LINE_KEY, "status", "raw_line"))
    loaded = union_by_name(
        [shipments.read().withColumn("status", F.lit("ok")), quarantine.read()]
    )
    return loaded.select(*LINE_KEY, "status", *FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers, then add `status` and the typed fields (null unless "ok")."""
    data_lines = lines.filter(~F.col("raw_line").isin("", "\r", HEADER, HEADER + "\r"))
    data_lines = data_lines.withColumn(
        "fields", F.split(F.regexp_replace("raw_line", r"\r\z", ""), r"\|")
    )
    raw_fields = {
        name: F.nullif(F.get("fields", i), F.lit("")) for i, name in enumerate(FIELDS)
    }
    order_id, locality_id, address, shipped_at = map(F.col, FIELDS)
    # The cast rejects invalid calendar dates but accepts loose formats, so TIME_PATTERN checks those.
    timestamp = F.concat(shipped_at, F.lit("Z")).try_cast("timestamp")
    status = (
        F.when(F.size("fields") != len(FIELDS), "field_count")
        .when(~order_id.rlike(ID_PATTERN) | ~locality_id.rlike(ID_PATTERN), "bad_id")
        .when(shipped_at.isNotNull() & F.isnull("time"), "bad_time")
        .otherwise("ok")
    )
    typed_fields = (
        order_id.try_cast("bigint"),
        locality_id.try_cast("bigint"),
        address,
        F.col("time"),
    )
    is_valid = F.col("status") == "ok"
    return (
        data_lines.withColumns(raw_fields)
        .withColumn("time", F.when(shipped_at.rlike(TIME_PATTERN), timestamp))
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in zip(FIELDS, typed_fields)}
        )
        .drop("fields", "time")
    )


def _append_new_lines(table: StoredTable, lines: DataFrame) -> None:
    if table.exists:
        lines = lines.join(table.read(), LINE_KEY, "anti")
    table.append(lines)
