"""Start, resume and stop streaming queries."""

from collections.abc import Callable
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from waybook.errors import StorageError
from waybook.sources.files import exists
from waybook.sources.scratch import OutputPath, resolve_output_path
from waybook.sources.stored import StoredTable
from waybook.sources.tables import Source, as_source

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BEFORE_FIRST_BATCH = -1


class StreamJob:
    """A streaming job that stores its checkpoint and tables in the folder `name` under `output`.

    With a trigger interval `every`, such as "1 minute", the query runs until stopped. Without one,
    it processes the available data and exits; the next run on the same `output` resumes from there.
    `max_files` limits the number of files per input in each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: OutputPath,
        every: str | None,
        max_files: int | None,
    ):
        self.spark = spark
        self.folder = resolve_output_path(spark, output, name)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}

    def arriving(self, source: Source, table: str) -> DataFrame:
        return as_source(source).stream(self.spark, table, self._options)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        final_sink: StoredTable,
        stateful: bool = False,
    ) -> None:
        """Call `process_batch` on each micro-batch; it must tag its writes with `batch=batch_id`.

        Spark replays a batch that was in progress when the job stopped. The replay is skipped if
        the batch is already committed to `final_sink`, the table that `process_batch` writes last.
        For a `stateful` stream, each batch contains only the updated aggregate rows.
        """
        checkpoint_folder = f"{self.folder}/checkpoint"
        if is_batch_committed(final_sink, 0) and not exists(
            self.spark, checkpoint_folder
        ):
            # Batch IDs would restart at 0, so new batches would be treated as already committed.
            raise StorageError(
                f"{checkpoint_folder} is gone; start again in a new output folder"
            )

        def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_committed(final_sink, batch_id):
                # Force evaluation: Spark updates streaming state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, batch_id)

        with _use_rocksdb_state_store(self.spark) if stateful else nullcontext():
            query = (
                stream_df.writeStream.foreachBatch(process_batch_idempotently)
                .outputMode("update" if stateful else "append")
                .option("checkpointLocation", checkpoint_folder)
                .trigger(**self._trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not final_sink.exists:
            # No input yet. Create empty tables so that readers do not fail on missing ones.
            process_batch(
                self.spark.createDataFrame([], stream_df.schema), BEFORE_FIRST_BATCH
            )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    return table.marks.get("batch", BEFORE_FIRST_BATCH - 1) >= batch_id


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession):
    """Start queries in this context with off-heap RocksDB state, unless a provider is set."""
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)
