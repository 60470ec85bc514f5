"""Define the two versions of the shipment view and bind them to source tables and a view name."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from waybook.errors import InvalidViewError
from waybook.functions.money import HIGH_COST, Amount, is_high_cost
from waybook.functions.names import unique_name
from waybook.plans.listing import (
    GEO_LISTING_COLUMNS,
    GEO_LISTING_INPUTS,
    LISTING_COLUMNS,
    LISTING_INPUTS,
    ListingHotKeys,
    listing,
    join_geography,
)
from waybook.plans.listing_sql import build_listing_sql
from waybook.sources.tables import Source, Tables, as_source, open_tables
from waybook.views.stores import (
    Definition,
    SessionViewStore,
    StoreLocation,
    get_view_store,
)


class ViewDefinition(NamedTuple):
    """A SQL template with a `{table}` placeholder per table and `{listing}` for the listing joins.

    `plan` is an optional DataFrame equivalent, built from the listing and the source tables.
    `needed` lists the required input columns.
    """

    sql: str
    plan: Callable[[DataFrame, Tables], DataFrame] | None = None
    needed: tuple[str, ...] = GEO_LISTING_INPUTS


LISTING = ViewDefinition(
    "SELECT given_names, surnames, cost, address FROM {listing}",
    lambda listing_df, tables: listing_df.select(*LISTING_COLUMNS),
    LISTING_INPUTS,
)

GEO_LISTING_VIEW = ViewDefinition(
    """
    SELECT listing.given_names, listing.surnames, listing.cost, listing.address,
        locality.name AS locality, province.name AS province
    FROM {listing} AS listing
    JOIN {localities} AS locality ON locality.id = listing.locality_id
    JOIN {provinces} AS province ON province.id = locality.province_id
    """,
    lambda listing_df, tables: join_geography(listing_df, tables).select(
        *GEO_LISTING_COLUMNS
    ),
)


class ShipmentView:
    """A view named `name` in `store` (see `get_view_store`) over the tables of `source`.

    The constructor validates the `needed` columns but does not create the view. An unnamed view
    gets a generated name and is dropped when the `with` block exits; DataFrames read from it
    remain valid.

    A named, permanent or `live` view is defined as SQL that references its tables by name. Spark
    re-lists source folders on every query, so plain SQL picks up newly added files. File listings
    are cached for DataFrames and catalog tables; for those, run `REFRESH TABLE <view>` first.
    Pass known hot keys as `hot` to skip hot key detection for a SQL-defined view.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name: str | None = None,
        store: StoreLocation = None,
        needed: tuple[str, ...] = GEO_LISTING_INPUTS,
        live: bool = False,
        hot: ListingHotKeys | None = None,
    ):
        self.spark = spark
        self.views = get_view_store(spark, store)
        self.name = name or unique_name("shipment_listing")
        self._throwaway = name is None
        self._temporary = isinstance(self.views, SessionViewStore)
        self._live = live or not (self._throwaway and self._temporary)
        self.tables = open_tables(spark, source, *needed)
        self._source = as_source(source)
        self._hot = hot
        self._table_views: dict[str, str] = {}

    def table_view(self, table: str) -> str:
        """Get or create a table's temporary view and return its name; `__exit__` handles cleanup."""
        if table not in self._table_views:
            self._table_views[table] = unique_name(table)
            self.tables.by_name()[table].createTempView(self._table_views[table])
        return self._table_views[table]

    def exists(self) -> bool:
        return self.views.exists(self.name)

    def create(self, definition: ViewDefinition = LISTING) -> None:
        self.views.create(self.name, self._bound(definition))

    def alter(self, definition: ViewDefinition = GEO_LISTING_VIEW) -> None:
        self.views.alter(self.name, self._bound(definition))

    def drop(self) -> None:
        self.views.drop(self.name)

    def read(self) -> DataFrame:
        return self.views.read(self.name)

    def high_cost(self, threshold: Amount = HIGH_COST) -> DataFrame:
        """Return high-cost rows with all columns. The filter is pushed down to the orders scan."""
        return self.read().filter(is_high_cost(threshold))

    def _bound(self, definition: ViewDefinition) -> Definition:
        if definition.plan and not self._live:
            return definition.plan(self._listing, self.tables)
        listing_sql = self._listing_sql if "{listing}" in definition.sql else None
        return definition.sql.format(listing=listing_sql, **self._table_names)

    # Cached so that hot key detection runs only once across create and alter.
    @cached_property
    def _listing(self) -> DataFrame:
        return listing(self.tables)

    @cached_property
    def _listing_sql(self) -> str:
        return build_listing_sql(self.tables, self._table_names, self._hot)

    @cached_property
    def _table_names(self) -> dict[str, str]:
        return {table: self._table_name(table) for table in self.tables.by_name()}

    def _table_name(self, table: str) -> str:
        try:
            return self._source.lasting_name(self.spark, table)
        except InvalidViewError:
            if not self._temporary:
                raise
            return self.table_view(table)

    def __enter__(self) -> "ShipmentView":
        return self

    def __exit__(self, *exc_info) -> None:
        view_exists = self.exists()
        if view_exists and not self._throwaway:
            return
        if view_exists:
            self.drop()
        for name in self._table_views.values():
            self.spark.catalog.dropTempView(name)
