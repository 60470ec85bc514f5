"""Session, catalog and folder view stores with strict create, alter, read and drop semantics.

Spark's own API is lenient: replacing a missing temporary view creates it, and dropping one is a
no-op. Here an invalid operation raises a descriptive `ViewError` and leaves the store unchanged.
"""

import os
import re
from abc import ABC, abstractmethod
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from waybook.errors import InvalidViewError, ViewExistsError, ViewNotFoundError
from waybook.functions.names import quote_qualified_name
from waybook.sources.files import Journal

Definition = str | DataFrame
StoreLocation = str | os.PathLike | None

CATALOG = "catalog"


class ViewStore(ABC):
    """Base class for stores of non-materialized Spark SQL views. Names are case-insensitive."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the view exists in this store."""

    @abstractmethod
    def create(self, name: str, definition: Definition) -> None:
        """Create a new view."""

    @abstractmethod
    def alter(self, name: str, definition: Definition) -> None:
        """Replace the entire definition of an existing view, including its schema."""

    @abstractmethod
    def drop(self, name: str) -> None:
        """Drop the view without affecting its underlying tables."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return a DataFrame over the view's current files, unaffected by a later alter or drop."""


class CatalogViewStore(ViewStore):
    """Permanent views in Spark's catalog. They outlive the application if it has a metastore."""

    _TABLE_TYPE = "VIEW"
    _CREATE = "CREATE VIEW"

    def exists(self, name: str) -> bool:
        catalog = self.spark.catalog
        identifier = quote_qualified_name(name)
        if not catalog.tableExists(identifier):
            return False
        return catalog.getTable(identifier).tableType == self._TABLE_TYPE

    def create(self, name: str, definition: Definition) -> None:
        # Reject any name collision, since temporary views shadow permanent tables and views.
        if self.spark.catalog.tableExists(quote_qualified_name(name)):
            raise ViewExistsError(f"the name {name} is taken")
        self._define(self._CREATE, name, definition)

    def alter(self, name: str, definition: Definition) -> None:
        self._require(name)
        self._define("ALTER VIEW", name, definition)

    def drop(self, name: str) -> None:
        self._require(name)
        self.spark.sql(f"DROP VIEW {quote_qualified_name(name)}")

    def read(self, name: str) -> DataFrame:
        self._require(name)
        self.spark.catalog.refreshTable(quote_qualified_name(name))
        return self.spark.table(quote_qualified_name(name))

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise ViewNotFoundError(f"there is no view {name}")

    def _define(self, statement: str, name: str, definition: Definition) -> None:
        with _translate_analysis_errors(name):
            self.spark.sql(
                f"{statement} {quote_qualified_name(name)} AS {_require_sql_text(definition)}"
            )


class SessionViewStore(CatalogViewStore):
    """Session-scoped temporary views. This is the only store that accepts DataFrame definitions."""

    _TABLE_TYPE = "TEMPORARY"
    _CREATE = "CREATE TEMPORARY VIEW"

    def _define(self, statement: str, name: str, definition: Definition) -> None:
        if isinstance(definition, str):
            super()._define(statement, name, definition)
            return
        if len({column.lower() for column in definition.columns}) < len(
            definition.columns
        ):
            raise InvalidViewError(
                f"view {name} would repeat a column: {definition.columns}"
            )
        with _translate_analysis_errors(name):
            definition.createOrReplaceTempView(quote_qualified_name(name))


class FolderViewStore(ViewStore):
    """Permanent views stored as SQL text in a shared folder, with no metastore required.

    Use fully qualified table names, since each reader resolves the SQL in its own session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def exists(self, name: str) -> bool:
        return self.last_statement(name) in ("create", "alter")

    def last_statement(self, name: str) -> str | None:
        """Return the view's latest operation ("create", "alter" or "drop"), if any."""
        record = self._journal(name).record
        return record["statement"] if record else None

    def create(self, name: str, definition: Definition) -> None:
        journal = self._journal(name)
        if journal.record and journal.record["sql"]:
            raise ViewExistsError(f"the name {name} is taken")
        journal.write({"statement": "create", "sql": self._checked(name, definition)})

    def alter(self, name: str, definition: Definition) -> None:
        journal = self._journal_of_existing(name)
        journal.write({"statement": "alter", "sql": self._checked(name, definition)})

    def drop(self, name: str) -> None:
        self._journal_of_existing(name).write({"statement": "drop", "sql": None})

    def read(self, name: str) -> DataFrame:
        # Wrap the stored SQL in a subquery so it stays read-only even if the file was edited.
        return self.spark.sql(
            f"SELECT * FROM ({self._journal_of_existing(name).record['sql']}\n)"
        )

    def _journal(self, name: str) -> Journal:
        if not re.fullmatch(r"\w+", name):
            raise InvalidViewError(
                f"{name!r} is not made of letters, digits and underscores"
            )
        return Journal(self.spark, f"{self.folder}/{name.lower()}")

    def _journal_of_existing(self, name: str) -> Journal:
        journal = self._journal(name)
        if not (journal.record and journal.record["sql"]):
            raise ViewNotFoundError(f"there is no view {name} in {self.folder}")
        return journal

    def _checked(self, name: str, definition: Definition) -> str:
        """Validate and return the SQL, using a new session to exclude session-scoped objects."""
        sql_text = _require_sql_text(definition).rstrip("; \n")
        SessionViewStore(self.spark.newSession()).create(f"trial_of_{name}", sql_text)
        return sql_text


def get_view_store(spark: SparkSession, store: StoreLocation = None) -> ViewStore:
    """Return a session store for None, a catalog store for "catalog", or else a folder store."""
    if store is None:
        return SessionViewStore(spark)
    if store == CATALOG:
        return CatalogViewStore(spark)
    return FolderViewStore(spark, os.fspath(store))


def _require_sql_text(definition: Definition) -> str:
    if not isinstance(definition, str):
        raise InvalidViewError("a permanent view must be defined by SQL text")
    return definition


@contextmanager
def _translate_analysis_errors(name: str):
    try:
        yield
    except AnalysisException as error:
        if (error.getCondition() or "").endswith("TABLE_OR_VIEW_ALREADY_EXISTS"):
            raise ViewExistsError(f"the name {name} is taken") from error
        raise InvalidViewError(
            f"invalid definition of {name}: {error.getMessage()}"
        ) from error
