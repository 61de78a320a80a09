"""Spark session setup and tuning, and shared storage for data that must survive executor loss."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"
OUTPUT_DIR_SETTING = "spark.wattahead.output.dir"

# Readings take about twenty times their compressed size in an aggregate's hash table.
TASK_BYTES = 16 << 20
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_OWN_PARTITIONS_SETTING = "spark.wattahead.sized.partitions"
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_OWN_SPLITS_SETTING = "spark.wattahead.sized.splits"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Call-site capture dominates the time it takes to build plans with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("wattahead")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def size_tasks(spark: SparkSession, n_bytes: int) -> None:
    """Tune partitioning so that a large input runs in more tasks rather than larger ones.

    Scan and shuffle settings change only if ``n_bytes`` is too large for one task per core.
    User-configured settings are left unchanged.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_bytes <= TASK_BYTES * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return
    for setting in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        if spark.conf.get(f"spark.sql.{setting}", None) is None:
            spark.conf.set(f"spark.sql.{setting}", TASK_BYTES)
    current = spark.conf.get(_PARTITIONS_SETTING, None)
    if current == spark.conf.get(_OWN_PARTITIONS_SETTING, None):
        # Shuffle data is up to four times the size of the source Parquet files.
        n_partitions = max(
            shuffle_partitions, int(current or 0), math.ceil(4 * n_bytes / TASK_BYTES)
        )
        for setting in (_PARTITIONS_SETTING, _OWN_PARTITIONS_SETTING):
            spark.conf.set(setting, n_partitions)


def set_min_scan_partitions(spark: SparkSession, n_partitions: int) -> None:
    """Raise the minimum number of file scan partitions, unless the user has configured it."""
    current = spark.conf.get(_SPLITS_SETTING, None)
    if current != spark.conf.get(_OWN_SPLITS_SETTING, None):
        return
    if n_partitions > int(current or spark.sparkContext.defaultParallelism):
        for setting in (_SPLITS_SETTING, _OWN_SPLITS_SETTING):
            spark.conf.set(setting, n_partitions)


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory. On a cluster, it must be configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattahead-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise generate, log and return a unique output path.

    Generated paths are under ``spark.wattahead.output.dir``, or the shared directory if unset.
    """
    if out_dir:
        return str(out_dir).rstrip("/")
    base_dir = spark.conf.get(OUTPUT_DIR_SETTING, None) or shared_dir(spark)
    job_dir = f"{base_dir.rstrip('/')}/wattahead-{uuid.uuid4().hex}"
    log.info("Writing this job's tables to %s", job_dir)
    return job_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession,
    job: Callable,
    arguments: Sequence,
    max_workers: int | None = None,
) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks don't leave executors idle.

    Use ``max_workers`` to limit concurrency for memory-intensive jobs.
    """
    with ThreadPoolExecutor(max_workers or len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
    return [future.result() for future in futures]


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Limit the size of generated methods, unless a limit is already configured.

    Whole-stage codegen turns a stage with about 80 columns into a single method. The JVM does not
    JIT-compile methods larger than 8,000 bytes, and interprets them for every row instead.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
