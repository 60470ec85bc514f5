from datetime import date
from decimal import Decimal

import pytest

from tests import odd_rows
from tests.support import to_multiset, append_tables
from waybook import views
from waybook.cli import build_parser, run
from waybook.errors import MissingTableError, ViewNotFoundError
from waybook.jobs import JOBS


def parse(command: str):
    return build_parser().parse_args(command.split())


def test_job_applies_options_and_saves_result(spark, odd, tmp_path):
    run(
        spark,
        parse(
            f"high_cost_orders --source {odd} --threshold 89999.5 --save {tmp_path}/out"
        ),
    )
    assert set(
        to_multiset(spark.read.parquet(f"{tmp_path}/out").select("order_id"))
    ) == {(14,), (20,)}


def test_prints_result_without_save_option(spark, odd, capsys):
    run(spark, parse(f"listing_name_search --source {odd} --term DIAZ"))
    stdout = capsys.readouterr().out
    assert "Díaz" in stdout and "Núñez" not in stdout


def test_view_create_requires_three_tables_and_drop_requires_none(spark, tmp_path):
    tables = {
        name: odd_rows.TABLES[name]
        for name in ("customers", "sales_orders", "shipments")
    }
    source = append_tables(tmp_path / "in", **tables)
    store_arg = f"--store {tmp_path}/views"
    run(spark, parse(f"view create listing --source {source} {store_arg}"))
    with pytest.raises(MissingTableError, match="localities"):
        run(spark, parse(f"view alter listing --source {source} {store_arg}"))
    run(spark, parse(f"view drop listing {store_arg}"))
    with pytest.raises(ViewNotFoundError):
        run(spark, parse(f"view select listing {store_arg}"))


def test_options_are_parsed_as_annotated_types():
    batch_args = "--batch-ends 2025-01-01 2025-02-01 --no-final"
    args = parse(f"listing_incremental_load --source in {batch_args}")
    assert (args.batch_ends, args.final) == (
        [date(2025, 1, 1), date(2025, 2, 1)],
        False,
    )
    assert parse(
        "high_cost_orders --database shop --threshold 0.1"
    ).threshold == Decimal("0.1")
    with pytest.raises(SystemExit):
        parse("high_cost_orders --source in --threshold much")


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
