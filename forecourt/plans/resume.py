"""Resumable long-table build that commits in chunks, for runs too expensive to restart.

The first step joins and labels the sources once and persists the result. Each date range is then
sorted, unpivoted and committed with a progress checkpoint. Chunks accumulate in a staging table that
is promoted to the long table only when complete, and all come from one snapshot of the sources.
"""

from collections.abc import Callable
from contextlib import suppress
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.graph import PriceModels
from forecourt.models.long_table import LONG_TABLE
from forecourt.plans.build import (
    commit_long_table,
    freshness,
    require_lookup,
    stage_long_table,
)
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.progress import BUILT_AS_KEY
from forecourt.sources.scratch import shuffle_cleanup
from forecourt.sources.tables import MODEL_SOURCES

_UNDER_WAY = "build_under_way"
_PREPARED = "build_prepared"
_PIECES = "build_pieces"


class BuildStopped(RuntimeError):
    """Raised when a build is stopped intentionally. The build can be resumed."""


def fingerprint_sources(models: PriceModels) -> str:
    """Return a hash of the source files' paths, sizes and modification times."""

    def hash_file_metadata(table_name: str) -> DataFrame:
        table_df = models.tables[table_name]
        files_df = table_df.sparkSession.read.format("binaryFile").load(
            list(map(unquote, table_df.inputFiles()))
        )
        return files_df.selectExpr("xxhash64(path, length, modificationTime) AS file")

    return str(
        reduce(DataFrame.union, map(hash_file_metadata, MODEL_SOURCES))
        .agg(F.bit_xor("file"))
        .first()[0]
    )


def _split_date_ranges(sides_df: DataFrame, pieces: int) -> list[list[str]]:
    """Split the distinct dates evenly into at most `pieces` inclusive [start, end] ranges."""
    dates = [
        day.isoformat()
        for (day,) in sorted(sides_df.select("date").distinct().collect())
    ]
    boundaries = sorted({len(dates) * i // pieces for i in range(pieces + 1)})
    return [[dates[start], dates[end - 1]] for start, end in pairwise(boundaries)]


def build_in_chunks(
    models: PriceModels,
    dataset: Dataset,
    build_id: str,
    pieces: int = 3,
    before_commit: Callable[[int, int], None] | None = None,
) -> list[int]:
    """Start or resume a build and return the numbers of the chunks committed by this run.

    A different `build_id` starts a new build. `before_commit` is called with the chunk number and total
    chunk count after each chunk is written, and can abort the build by raising.
    """
    if dataset.progress.get(BUILT_AS_KEY) == build_id:
        return []
    state = dataset.progress.get(_UNDER_WAY)
    if not state or state["id"] != build_id:
        require_lookup(models)
        with shuffle_cleanup(dataset.spark):
            sides_version = dataset.stage(
                _PREPARED, models.with_counted_lookup().labelled_sides
            )
        state = {
            "id": build_id,
            "ranges": _split_date_ranges(dataset.read(sides_version), pieces),
            "done": 0,
        }
        dataset.commit({_PREPARED: sides_version, _PIECES: None}, {_UNDER_WAY: state})

    pending_chunks = list(enumerate(state["ranges"], 1))[state["done"] :]
    for chunk_number, (start, end) in pending_chunks:
        with shuffle_cleanup(dataset.spark):
            chunk_version = stage_long_table(
                dataset[_PREPARED].filter(F.col("date").between(start, end)), dataset
            )
        if before_commit:
            before_commit(chunk_number, len(state["ranges"]))
        combined_version = chunk_version.added_to(dataset.versions.get(_PIECES))
        dataset.commit(
            {_PIECES: combined_version}, {_UNDER_WAY: state | {"done": chunk_number}}
        )

    final_version = dataset.versions.get(_PIECES) or stage_long_table(
        dataset[_PREPARED], dataset
    )
    progress = freshness(models, dataset) | {_UNDER_WAY: None, BUILT_AS_KEY: build_id}
    commit_long_table(
        dataset, {LONG_TABLE: final_version, _PREPARED: None, _PIECES: None}, progress
    )
    return [chunk_number for chunk_number, _ in pending_chunks]


def summarise_by_year(long_prices_df: DataFrame) -> DataFrame:
    """Compute control totals for a long table by year, product and tax side."""
    return long_prices_df.groupBy(
        F.year("date").alias("year"), "product_name", "taxes"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country_code").alias("countries"),
        F.try_sum("price").alias("price_sum"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def resume_stopped_build(
    spark: SparkSession, source_dir: str, target: str | None = None, pieces: int = 3
) -> DataFrame:
    """Simulate a mid-build failure, resume the build and return the table's control totals.

    The failure is injected after the middle chunk is written but before it is committed. A final run
    demonstrates idempotency: rerunning a completed build is a no-op unless a source file changes.
    """
    models = PriceModels.of(spark, source_dir)
    path = open_target(spark, target).path
    build_id = fingerprint_sources(models)

    def fail_on_middle_chunk(chunk_number: int, num_chunks: int) -> None:
        if chunk_number == num_chunks // 2 + 1:
            raise BuildStopped(build_id)

    with suppress(BuildStopped):
        build_in_chunks(
            models, Dataset(spark, path), build_id, pieces, fail_on_middle_chunk
        )
    build_in_chunks(models, Dataset(spark, path), build_id, pieces)
    build_in_chunks(models, Dataset(spark, path), build_id, pieces)
    return summarise_by_year(Dataset(spark, path)[LONG_TABLE])
