"""Spark runtime utilities: session setup, shared scratch storage and parallel actions."""

from __future__ import annotations

import atexit
import gc
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Order lines are about six times larger in a shuffle than in Parquet, so this yields partitions of roughly 200 MB.
SOURCE_BYTES_PER_PARTITION = 32 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
MAX_PARTITIONS = 200_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "3min",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A pipeline reuses more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming queries keep state for every line ever seen, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Boosting runs thousands of short Python tasks, and loopback TCP can stall each for 40 ms.
    "spark.python.unix.domain.socket.enabled": "true",
    # The application is dedicated to these jobs, so tuning its Python workers is safe; see `learning.blocks`.
    "spark.ebbwatch.freezeWorkerImports": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("ebbwatch")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, source: str) -> None:
    """Set the shuffle partition count from the source size, unless it is explicitly configured.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation.
    """
    if PARTITIONS_SETTING not in spark.conf.getAll:
        num_partitions = min(
            files.size(spark, source) // SOURCE_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        spark.conf.set(PARTITIONS_SETTING, max(num_partitions, core_count(spark)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, as they do under `local[n]`."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local mode defaults to a temporary directory deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="ebbwatch-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}/ebbwatch-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger Spark's cleanup of unreferenced shuffles, broadcasts and checkpoints.

    Cleanup runs only after garbage collection, which is rare on a driver that mostly waits for tasks.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within a `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(rows: DataFrame) -> DataFrame:
    """Repartition only if there are fewer partitions than cores, so expensive per-row work uses every core."""
    num_cores = core_count(rows.sparkSession)
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores)
    )


def run_in_parallel[V](spark: SparkSession, *actions: Callable[[], V]) -> list[V]:
    """Run independent Spark actions concurrently, so that short stages can use otherwise idle cores.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
