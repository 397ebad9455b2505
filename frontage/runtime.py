"""Spark session utilities: size thresholds, shared scratch storage and concurrent job submission."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any
from weakref import WeakSet

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class Threshold:
    """A configurable size at which an operator switches execution strategy. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Threshold("spark.frontage.broadcastBytes", 32 * 2**20)
ROWS_PER_TASK = Threshold("spark.frontage.rowsPerTask", 250_000)
TILE_POINTS = Threshold("spark.frontage.tilePoints", 8192)
CUBE_POINTS = Threshold("spark.frontage.cubePoints", 1024)
LINK_POINTS = Threshold("spark.frontage.linkPoints", 24)

_shipping = threading.Lock()
_shipped_to = WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("frontage").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path used to list, rename or read small files on Spark-supported storage."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write or overwrite a small file on any file system that Spark supports."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file from any file system that Spark supports."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="frontage-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect table-level aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return materialize(observed_df), observation.get


def stored(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is smaller and allows column pruning on later reads."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def store_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stored`, but also collect table-level aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return stored(observed_df), observation.get


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on executor disks for the duration of a ``with`` block, leaving memory free for other work.

    Cached data is read in batches, whereas a checkpoint is deserialized row by row. Lost partitions are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def release_scratch(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark can clean up unreferenced shuffles and checkpoints.

    Spark only detects them after a GC on the driver, which runs every 30 minutes when the driver is idle.
    """
    spark._jvm.System.gc()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to Python workers. Skip it if run from an archive, which the submitter has shipped."""
    package_dir = Path(__file__).parent
    with _shipping:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        archive_path = f"{new_scratch_dir(spark, package_dir.name)}.zip"
        write_file(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_to.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list:
    """Run independent callables in a thread pool, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
