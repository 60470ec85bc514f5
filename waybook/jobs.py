"""Registry of all jobs."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from waybook import estimates, loads, models, quality, reports, streaming, views

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (views, reports, quality, loads, streaming, estimates, models)
    for name in package.__all__
}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference query for `job` with default options, or None if it has none.

    Jobs expressible in SQL have a `<job>.sql` file next to their module. The query favors clarity
    over speed, and the tests compare the job's output against it.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
