"""Custom exceptions raised by the library."""


class WaybookError(Exception):
    """Base class for all waybook exceptions."""


class MissingTableError(WaybookError):
    """A required table is missing from the source. `table` holds its name."""

    def __init__(self, source: object, table: str):
        super().__init__(f"{source} has no table {table}")
        self.table = table


class MissingColumnError(WaybookError):
    """A required column is missing from an input table."""


class StorageError(WaybookError):
    """No shared folder is available, or a write conflicts with a concurrent writer."""


class ViewError(WaybookError):
    """A view statement was rejected. The view is left unchanged."""

    outcome: str


class ViewNotFoundError(ViewError):
    """The view to read, alter or drop does not exist."""

    outcome = "not_found"


class ViewExistsError(ViewError):
    """The view cannot be created because its name is already in use."""

    outcome = "already_exists"


class InvalidViewError(ViewError):
    """The view name or definition is invalid."""

    outcome = "invalid"
