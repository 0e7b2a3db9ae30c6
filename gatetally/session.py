"""Spark session configuration and helpers for caching and staging intermediate results."""

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance settings only; none of these affects results.
_TUNING_CONF = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Estimate files at their in-memory size to avoid broadcasting large, well-compressed tables.
    "spark.sql.sources.fileCompressionFactor": "8",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep several years of daily sketches in memory without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Unlike the default INT96, this encoding has statistics for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Keep splits small: a rewrite task sorts its entire input, which is over 10x larger in memory.
REWRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

# Local mode has few cores and little data. Lower the thresholds to use all cores even for a skewed
# key of a few megabytes, or a small write dominated by opening files in hundreds of date partitions.
_LOCAL_MODE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Above this many shuffle partitions Spark tracks only the average block size, which hides skew,
# unless the block skew factor is set at startup so that outlier sizes are recorded too.
_MAX_ACCURATE_STATS_PARTITIONS = 2000
_BLOCK_SKEW_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

_STARTUP_CONF = {
    _BLOCK_SKEW_FACTOR_KEY: "3",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing every expression's Python call site takes longer than planning the fact table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code, so a larger cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("gatetally").config(
        map=_STARTUP_CONF | (extra_conf or {})
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession, extra_conf: dict | None = None) -> SparkSession:
    """Apply the performance settings the jobs expect, without overriding any already set."""
    listing_parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
    default_conf = _TUNING_CONF | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    if _is_local_mode(spark):
        default_conf |= _LOCAL_MODE_CONF
    for key, value in (default_conf | (extra_conf or {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    exceeds_stats_limit = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ACCURATE_STATS_PARTITIONS
    )
    if exceeds_stats_limit and spark.conf.get(_BLOCK_SKEW_FACTOR_KEY, None) is None:
        warnings.warn(
            f"hot keys may go unsplit: start Spark with {_BLOCK_SKEW_FACTOR_KEY}=3"
        )
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    On a cluster, `spark.checkpoint.dir` must be set. Only local mode falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatetally-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def generate_unique_name() -> str:
    """Generate a unique file or directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{generate_unique_name()}"


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimiser
    accurate size statistics. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(staging_dir)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores, unless it already uses more than half of them."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = 2 * rows.rdd.getNumPartitions() <= num_cores
    return rows.repartition(num_cores, rows.columns[0]) if needs_repartition else rows


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed.

    The cache is populated eagerly so that concurrent steps do not each compute the DataFrame.
    """
    if rows.storageLevel.useDisk or rows.storageLevel.useMemory:
        yield rows
        return
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently. Wait for all to finish before raising the first error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
