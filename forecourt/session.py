"""Recommended SparkSession configuration and library-specific session settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No watermark evicts streaming state, so keep it on disk in RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "forecourt") -> SparkSession.Builder:
    """Return a builder with the recommended config. Master and resource sizing are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values for actions run inside the `with` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def single_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits each task to reading at most one file."""
    return settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may process. Larger groups are split."""
    return int(spark.conf.get("spark.forecourt.maxGroupRows", "500000"))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of wide rows per sort or aggregation task."""
    return int(spark.conf.get("spark.forecourt.taskRows", "200000"))


def partition_period(spark: SparkSession) -> str:
    """Return the date partition granularity for new tables."""
    period = spark.conf.get("spark.forecourt.partitionPeriod", "year")
    if period not in ("year", "month", "week"):
        raise ValueError(
            f"spark.forecourt.partitionPeriod is {period}, not year, month or week."
        )
    return period


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. A batch always includes at least one file."""
    return int(spark.conf.get("spark.forecourt.maxBatchBytes", str(64 << 30)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
