"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waybook.errors import StorageError
from waybook.sources.files import get_filesystem_and_path

OutputPath = str | os.PathLike | None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybook-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output: OutputPath, name: str) -> str:
    """Return the path of `name` under `output`, or under a new folder if `output` is None.

    Reusing `output` lets a job resume from its previous run.
    """
    if output is None:
        output = f"{get_shared_folder(spark)}/waybook/{uuid.uuid4().hex}"
    return f"{os.fspath(output).rstrip('/')}/{name}"


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete only that folder on exit."""
    path = f"{get_shared_folder(spark)}/waybook/working-{uuid.uuid4().hex}"
    file_system, folder = get_filesystem_and_path(spark, path)
    file_system.mkdirs(folder)
    try:
        yield path
    finally:
        file_system.delete(folder, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to reliable storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
