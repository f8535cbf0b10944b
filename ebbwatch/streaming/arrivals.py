"""Read a source table as a stream and commit each micro-batch exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.runtime import core_count
from ebbwatch.schemas import TABLES, to_ddl
from ebbwatch.sources import files
from ebbwatch.sources.batches import BatchTables, fingerprint
from ebbwatch.sources.tables import Target, read_table

# Process the initial backlog in roughly this many micro-batches, subject to a per-batch file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_CORE = 4

# For checkpoints on a `file:` path, where Spark's default checkpoint file manager spawns several shell
# processes per commit unless Hadoop's native library is installed. A plain rename is atomic there, and
# files already have checksums.
POSIX_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def read_table_stream(
    source: str, table: str, target: Target, limits_batches: bool = True
) -> DataFrame:
    """Stream a table's existing and newly added files using its declared schema.

    A single-file table is first split into smaller files so that it is also processed incrementally. Jobs that
    scan stored rows in every batch disable `limits_batches`, so a large backlog does not cause many scans.
    """
    spark, folder = target.spark, files.table_path(source, table)
    if not files.is_folder(spark, folder):
        folder = _split_source_file(source, table, target)

    backlog_size = sum(
        not name.startswith(("_", ".")) for name in files.list_names(spark, folder)
    )
    max_files = MAX_FILES_PER_CORE * core_count(spark)
    files_per_trigger = (
        min(
            math.ceil(backlog_size / BACKLOG_BATCHES),
            max_files if limits_batches else backlog_size,
        )
        or max_files
    )
    return (
        spark.readStream.schema(to_ddl(TABLES[table]))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def run_stream(
    name: str,
    changes_df: DataFrame,
    target: Target,
    store: Callable[[DataFrame, BatchTables], None],
    trigger_interval: str | None = None,
) -> BatchTables:
    """Write the new and updated rows of each micro-batch, and return the tables once the query terminates.

    The query stops after all available files, unless `trigger_interval` (e.g. '1 minute') keeps it polling.
    `store` must evaluate its DataFrame exactly once, since each extra action reruns the stateful operators.
    """
    tables, is_replaying = target.batch_tables(), True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_replaying
        batch_name = f"{name}-batch-{batch_id}"
        is_replaying = is_replaying and tables.has_taken(batch_name)
        if is_replaying:
            # The query stopped between our commit and Spark's. Evaluate the batch anyway to update the state store.
            batch_df.write.format("noop").save(mode="overwrite")
            return
        with tables.batch(batch_name):
            store(batch_df, tables)

    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    checkpoint_path = files.qualify_path(
        target.spark, f"{target.folder}/checkpoints/{name}"
    )
    with _temporary_conf_defaults(
        target.spark,
        POSIX_CHECKPOINT_SETTINGS if checkpoint_path.startswith("file:") else {},
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return tables


def _split_source_file(source: str, table: str, target: Target) -> str:
    """Split a file into parts and return their folder. Raise if its data changed, as a stream cannot detect new rows."""
    spark, name = target.spark, f"deliveries/{table}"
    folder = files.table_path(target.folder, name)
    version = files.version(spark, files.table_path(source, table))
    split_metadata = target.load_document(name)
    if split_metadata is None or split_metadata["version"] != version:
        source_df = read_table(spark, source, table)
        if split_metadata is None:
            rows_per_file = math.ceil(
                source_df.count() / (BACKLOG_BATCHES * core_count(spark))
            )
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                folder, mode="overwrite"
            )
        elif fingerprint(source_df) != fingerprint(target.read(name)):
            raise ValueError(
                f"{table} in {source} has changed since {target.folder} took it; "
                "deliver new rows as further files of a folder, or start over in a new target"
            )
        target.save_document(name, {"version": version})
    return folder


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a streaming query can copy them at startup."""
    current_conf = spark.conf.getAll
    missing_settings = {
        name: value for name, value in settings.items() if name not in current_conf
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
