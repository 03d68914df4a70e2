"""Write a stream to a dataset with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.dataset import Dataset, TableVersion, open_target
from forecourt.sources.tables import UPDATES, Sources

# Takes a micro-batch and returns staged versions of the tables it changes.
BatchStep = Callable[[DataFrame, Dataset], Mapping[str, TableVersion]]


def run_stream(
    stream_df: DataFrame, dataset: Dataset, job: str, batch_step: BatchStep, **progress
) -> None:
    """Apply `batch_step` to all rows added or changed since the job's last run, then stop.

    Each batch's tables are committed atomically with its batch ID and any extra `progress`. Spark replays the last
    batch after a crash: a committed batch only restores state, and an uncommitted one left no visible changes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be evaluated exactly once, regardless of how the step uses it.
        changes_df = dataset.read(dataset.stage(f"{job}-batch", batch_df))
        if batch_id > dataset.progress.get(job, -1):
            staged = batch_step(changes_df, dataset)
            tables = {
                name: dataset.compacted(name, version)
                for name, version in staged.items()
            }
            dataset.commit(tables, {job: batch_id, **progress})
        dataset.discard_superseded()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{dataset.path}/_streams/{job}").awaitTermination()
    if job not in dataset.progress:
        # No data has arrived yet. Commit empty tables so readers can still query them.
        dataset.commit(
            batch_step(dataset.spark.createDataFrame([], stream_df.schema), dataset),
            {job: -1},
        )


def make_upsert_step(
    table: str,
    key_cols: list[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchStep:
    """Build a step that upserts each batch by `key_cols`. Keys filtered out by the optional `transform` are deleted."""

    def upsert_batch(df: DataFrame, dataset: Dataset) -> dict[str, TableVersion]:
        return {
            table: dataset.stage_upsert(
                table, transform(df) if transform else df, df.select(key_cols)
            )
        }

    return upsert_batch


def sync_from_updates(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    batch_step: BatchStep,
) -> DataFrame:
    """Stream the update feed through `transform` and `batch_step`, then return the updated target table."""
    dataset = open_target(spark, target)
    run_stream(
        transform(Sources(spark, source_dir).stream(UPDATES)),
        dataset,
        table,
        batch_step,
    )
    return dataset[table]
