"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import settings
from forecourt.sources.files import Folder

# A function that computes a DataFrame once and reads back the result, such as `materialize`.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary("forecourt")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action's shuffle files are cleaned up as soon as it finishes."""
    return settings(spark, _SHUFFLE_CLEANUP_CONFIG)


def materialize(
    rows: DataFrame, free_shuffles: bool = False, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back.

    This truncates the lineage and lets downstream steps prune columns and plan joins from the actual size. With
    `free_shuffles`, Spark removes the step's shuffle files immediately instead of waiting for garbage collection.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG if free_shuffles else {}):
        rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
