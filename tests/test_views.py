import subprocess
import sys
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

import waybook
from tests.support import to_multiset, append_tables, executed_plan
from waybook import views
from waybook.errors import InvalidViewError, ViewExistsError, ViewNotFoundError
from waybook.sources.stored import StoredTable
from waybook.views.lifecycle import run_next_statement
from waybook.views.shipment_view import (
    GEO_LISTING_VIEW,
    LISTING,
    ShipmentView,
    ViewDefinition,
)
from waybook.views.stores import (
    CatalogViewStore,
    FolderViewStore,
    SessionViewStore,
    get_view_store,
)

INES = ("Inés", "Núñez")
BRUNO = ("Bruno", None)


@pytest.fixture
def shop(spark, tmp_path):
    """Synthetic tables small enough to compute the expected listing by hand."""
    return append_tables(
        tmp_path / "shop",
        customers=[(1, *INES), (2, *BRUNO), (3, "Darío", "Sosa"), (None, "Eva", "Paz")],
        sales_orders=[
            (10, 1, "20000.0001"),
            (11, 1, "20000"),
            (12, 2, None),
            (13, None, "50000"),
        ],
        shipments=[
            (10, 100, "A 1"),
            (10, 100, "A 1"),
            (10, None, "B 2"),
            (11, 101, "C 3"),
            (12, 100, None),
            (13, 100, "D 4"),
            (None, 100, "E 5"),
        ],
        localities=[(100, "Centro", 1), (101, "Puerto", 9)],
        provinces=[(1, "Norte")],
    )


@pytest.fixture(params=["session", "catalog", "folder"])
def store(request, tmp_path):
    return {"session": None, "catalog": "catalog", "folder": tmp_path / "views"}[
        request.param
    ]


def test_view_lifecycle(spark, shop, store):
    above_threshold = Decimal("20000.0001")
    at_threshold = Decimal("20000")
    view = ShipmentView(spark, shop, "Listing", store)
    for operation in (view.read, view.alter, view.drop):
        with pytest.raises(ViewNotFoundError):
            operation()

    view.create()
    high_cost = Counter(
        {(*INES, above_threshold, "A 1"): 2, (*INES, above_threshold, "B 2"): 1}
    )
    all_rows = high_cost + Counter([(*INES, at_threshold, "C 3"), (*BRUNO, None, None)])
    report = view.high_cost()
    with pytest.raises(ViewExistsError):
        view.create(GEO_LISTING_VIEW)
    with pytest.raises(InvalidViewError):
        view.alter(ViewDefinition("SELECT no_such_column FROM {shipments}"))
    assert to_multiset(get_view_store(spark, store).read("LISTING")) == all_rows

    view.alter()
    assert to_multiset(view.high_cost()) == {
        (*INES, above_threshold, "A 1", "Centro", "Norte"): 2
    }
    assert view.read().count() == 3
    assert to_multiset(report) == high_cost

    append_tables(shop, shipments=[(11, 100, "F 6")])
    assert view.read().count() == 4

    view.drop()
    for operation_after_drop in (view.read, view.drop):
        with pytest.raises(ViewNotFoundError):
            operation_after_drop()
    assert spark.read.parquet(str(shop / "shipments.parquet")).count() == 8


@pytest.mark.parametrize(
    "text", ["SELEKT 1", "SELECT 1 AS a, 2 AS A", "DROP TABLE anything"]
)
def test_rejects_invalid_view_query(spark, store, text):
    view_store = get_view_store(spark, store)
    with pytest.raises(InvalidViewError):
        view_store.create("broken", text)
    assert not view_store.exists("broken")


def test_view_store_does_not_replace_or_drop_tables(spark):
    spark.range(3).write.saveAsTable("precious")
    for view_store in (SessionViewStore(spark), CatalogViewStore(spark)):
        with pytest.raises(ViewExistsError):
            view_store.create("precious", "SELECT 1 AS id")
        with pytest.raises(ViewNotFoundError):
            view_store.drop("precious")
    assert spark.table("precious").count() == 3


def test_rejects_dataframe_with_duplicate_columns(spark):
    with pytest.raises(InvalidViewError):
        SessionViewStore(spark).create("twice", spark.range(1).select("id", "id"))


def test_permanent_view_rejects_session_scoped_dependencies(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("fleeting")
    for view_store in (CatalogViewStore(spark), FolderViewStore(spark, str(tmp_path))):
        for definition in ("SELECT * FROM fleeting", spark.range(1)):
            with pytest.raises(InvalidViewError):
                view_store.create("lasting", definition)


def test_rejects_path_traversal_in_view_name(spark, tmp_path):
    with pytest.raises(InvalidViewError):
        FolderViewStore(spark, str(tmp_path)).create("../outside", "SELECT 1 AS id")


def test_only_named_views_stay_published(spark, shop):
    views_before = spark.sql("SHOW VIEWS").collect()
    views.shipment_listing_geo(spark, shop)
    views.catalog_listing(spark, shop)
    assert spark.sql("SHOW VIEWS").collect() == views_before

    views.high_cost_shipments(spark, shop, view_name="published")
    assert spark.sql("SELECT * FROM published").count() == 5
    with pytest.raises(ViewExistsError):
        views.shipment_view_script(spark, shop, view_name="published")
    assert spark.table("published").count() == 5


@pytest.mark.parametrize("store", [None, "catalog"])
def test_plain_spark_sql_sees_appended_files(spark, shop, store):
    name = f"following_{store}"
    views.shipment_listing(spark, shop, name, store)
    session = spark.newSession() if store else spark
    assert session.sql(f"SELECT * FROM {name}").count() == 5
    append_tables(shop, shipments=[(11, 100, "F 6"), (11, 100, "G 7")])
    assert session.sql(f"SELECT * FROM {name}").count() == 7


def test_dataframe_backed_view_sees_appended_files_after_refresh(spark, shop):
    dfs = {path.stem: spark.read.parquet(str(path)) for path in shop.iterdir()}
    views.shipment_listing(spark, dfs, "over_frames")
    append_tables(shop, shipments=[(11, 100, "F 6")])
    spark.sql("REFRESH TABLE over_frames")
    assert spark.sql("SELECT * FROM over_frames").count() == 6


def test_view_script_writes_report_and_is_idempotent(spark, shop, store, tmp_path):
    options = {"view_name": "scripted", "store": store, "output": tmp_path}
    first_result = to_multiset(views.shipment_view_script(spark, shop, **options))
    assert (
        to_multiset(views.shipment_view_script(spark, shop, **options)) == first_result
    )
    assert [row[-1] for row in sorted(first_result)] == [5, 3, 3, None]
    report = StoredTable(spark, f"{tmp_path}/high_cost_shipments").read()
    assert (len(report.columns), report.count()) == (4, 3)


def test_interrupted_script_resumes_at_next_statement(spark, shop, tmp_path):
    assert (
        run_next_statement(spark, shop, f"{tmp_path}/views", "shipment_listing")
        == "create"
    )
    resumed = views.view_survives_restart(spark, shop, output=tmp_path)
    assert set(to_multiset(resumed)) == {
        ("alter", True, 6, 3),
        ("drop", False, None, None),
    }


def test_reads_view_published_by_another_application(spark, shop, tmp_path):
    command = [
        sys.executable,
        "-m",
        "waybook",
        "shipment_listing",
        "--master",
        "local[2]",
    ]
    options = ["--source", shop, "--view-name", "kept", "--store", tmp_path / "views"]
    root = Path(waybook.__file__).parents[1]
    subprocess.run(command + options, check=True, timeout=300, cwd=root)
    assert FolderViewStore(spark, f"{tmp_path}/views").read("kept").count() == 5
    assert not list((tmp_path / "views").rglob("*.parquet"))


def test_view_supports_predicate_pushdown_and_column_pruning(
    spark, shop, store, as_if_large
):
    with ShipmentView(spark, shop, store=store) as view:
        view.create(LISTING)
        plan = executed_plan(view.high_cost().select("surnames"))
    assert "GreaterThan(cost,20000" in plan
    for pruned_column in ("address", "given_names", "shipped_at", "ordered_at"):
        assert pruned_column not in plan


def test_bucketed_view_is_read_without_shuffle(spark, odd, tmp_path, as_if_large):
    views.listing_from_buckets(spark, odd, "bucketed", tmp_path)
    plan = executed_plan(spark.sql("SELECT * FROM bucketed WHERE cost > 20000"))
    assert "Join" in plan and "Exchange" not in plan
    with pytest.raises(ViewExistsError):
        views.listing_from_buckets(spark, odd, "bucketed", tmp_path)
