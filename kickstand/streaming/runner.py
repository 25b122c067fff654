"""Read the change log as a stream and write streams to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kickstand.schema import to_ddl
from kickstand.sources.files import FileSystem
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source, open_tables
from kickstand.streaming.live_table import LiveTable

# A backlog is processed in micro-batches of at most this size.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Defaults that the session config can override. State uses the session's shuffle partition count.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's change log as a stream, including redelivered duplicates.

    A log passed as a DataFrame must already be streaming, such as one read from a message queue.
    """
    tables = open_tables(spark, source)
    stored = tables.stored("rental_changes")
    if not stored:
        return tables["rental_changes"]
    (path,) = stored.paths
    parent_dir, _, name = path.rpartition("/")
    reader = spark.readStream.schema(to_ddl(stored.types))
    # Use a glob pattern so the path can be either a single file or a landing directory.
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        f"{parent_dir}/{{{name}}}"
    )


def run_stream(
    stream_df: DataFrame,
    table: LiveTable,
    trigger: str | None = None,
    stage_batch: Callable[[DataFrame], Mapping[str, Stored]] | None = None,
    output_mode: str = "append",
) -> None:
    """Write all available input to a table, or run continuously at a ``trigger`` like "1 minute".

    ``stage_batch`` overrides the default staging of each micro-batch and may stage other tables too.
    The table's batch count is committed atomically with its rows, which makes writes idempotent: if
    Spark replays a batch after a restart, the count shows whether it was already committed.
    """
    store = table.store
    checkpoint = f"{store.root}/_checkpoints/{table.name}"
    if table.published().batches and not FileSystem(store.spark, checkpoint).exists(
        checkpoint
    ):
        raise RuntimeError(
            f"{table.name} can't be continued without its stream's checkpoint."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_batch_id = table.published().batches
        if batch_id > expected_batch_id:
            raise RuntimeError(
                f"{table.name} was rolled back behind its stream's checkpoint."
            )
        if batch_id == expected_batch_id:
            store.publish((stage_batch or table.stage)(batch_df))
        else:
            # Already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    with _with_default_settings(store.spark, STATE_STORE_SETTINGS):
        query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
