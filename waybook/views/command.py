"""The `waybook view` command: run one statement on a persistent view."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from waybook.functions.money import amount, is_high_cost
from waybook.sources.tables import Database
from waybook.views.shipment_view import GEO_LISTING_VIEW, LISTING, ShipmentView
from waybook.views.stores import get_view_store


def build_view_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("statement", choices=["create", "select", "alter", "drop"])
    parser.add_argument("view_name")
    parser.add_argument(
        "--store", required=True, help='where it is kept: "catalog" or a folder'
    )
    parser.add_argument(
        "--above", type=amount, help="select only the rows that cost more"
    )
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--source", metavar="FOLDER", help="to create or alter: the tables' folder"
    )
    source.add_argument(
        "--database", help="to create or alter: the tables' catalog database"
    )
    return parser


def run_view_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a view statement, opening only the tables it requires.

    Create opens three tables and alter opens five. Select and drop need no source.
    """
    name, statement = args.view_name, args.statement
    if statement == "select":
        df = get_view_store(spark, args.store).read(name)
        return df if args.above is None else df.filter(is_high_cost(args.above))
    if statement == "drop":
        return get_view_store(spark, args.store).drop(name)
    if not (args.source or args.database):
        raise ValueError(f"to {statement} a view, give --source or --database")
    source = args.source or Database(args.database)
    if statement == "create":
        return ShipmentView(spark, source, name, args.store, LISTING.needed).create(
            LISTING
        )
    return ShipmentView(spark, source, name, args.store, GEO_LISTING_VIEW.needed).alter(
        GEO_LISTING_VIEW
    )
