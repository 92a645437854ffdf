"""Spark session setup, library configuration and shared scratch storage."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkFiles
from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_ENABLED_CONF = "spark.sql.adaptive.enabled"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
HOT_GROUP_ROWS_CONF = "spark.revlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000
TABLE_BUCKETS_CONF = "spark.revlake.tableBuckets"

_MAX_SIZE_ESTIMATE = 1 << 128

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark clean up checkpoints that no DataFrame references. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Merges and streams reuse the same plans, but generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders slow down compilation of generated code and prevent sharing it with streams.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for non-interactive jobs. Master and resources come from ``spark-submit`` or ``settings``."""
    conf = SparkConf().setAppName(app_name).setAll(list(_SESSION_SETTINGS.items()))
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed group is split across tasks. It never affects results."""
    threshold = int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS)))
    if threshold < 1:
        raise ValueError(f"{HOT_GROUP_ROWS_CONF} must be positive, not {threshold}")
    return threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new tables. More buckets mean better pruning for small batches, and smaller files."""
    n_buckets = int(
        spark.conf.get(TABLE_BUCKETS_CONF, None)
        or math.ceil(get_shuffle_partitions(spark) / 4)
    )
    if n_buckets < 1:
        raise ValueError(f"{TABLE_BUCKETS_CONF} must be positive, not {n_buckets}")
    return n_buckets


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys, so that a query created in the block can copy them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, where it survives executor loss, and truncate its lineage.

    The upstream shuffle files are no longer needed afterwards, so Spark is asked to clean them up immediately.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        cleanup_enabled_df = df.select("*")
    return _cap_size_estimate(cleanup_enabled_df.checkpoint())


def _cap_size_estimate(df: DataFrame) -> DataFrame:
    """Reset an excessive size estimate. Checkpoints inherit it and each join multiplies it, which slows planning."""
    spark = df.sparkSession
    execution = df._jdf.queryExecution()
    if execution.optimizedPlan().stats().sizeInBytes() < _MAX_SIZE_ESTIMATE:
        return df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), df._jdf.schema(), False
        ),
        spark,
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's scratch directory, which must be configured on a cluster.

    Local sessions fall back to Spark's temporary application directory, which is deleted when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return SparkFiles.getRootDirectory()
