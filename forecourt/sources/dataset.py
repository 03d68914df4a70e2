"""The sink for every job: a directory of tables with atomic multi-table commits.

Overwriting a Parquet directory in place leaves it unreadable if the job fails partway. Instead, Spark
always writes to a new directory (staging), and a small numbered JSON manifest then lists the directories
that make up each table (committing). A commit can also record job progress, so a restart resumes exactly
where the job left off. A run only deletes data that it wrote and superseded itself; `Dataset.unused_folders`
lists the other candidates for cleanup.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.parallel import run_concurrently
from forecourt.session import partition_period
from forecourt.sources.files import Folder, unique_name
from forecourt.sources.scratch import create_scratch_folder

TARGETS = ("dev", "prod")
PARQUET_CODEC = "zstd"

_DEFAULT_PARTITION = "all"
# Every N upserts, merge the deltas into the base table if they have reached this fraction of its row count.
_UPSERTS_PER_FOLD, _FOLD_SHARE = 8, 1 / 8
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table after this job opened the dataset."""


@dataclass(frozen=True)
class Layout:
    """A table's file layout, optionally partitioned by a SQL expression.

    Unless an explicit sort order is given, rows are rebalanced and sorted by `gather_by`, the column
    the partition expression depends on. This avoids every task writing to every partition.
    """

    partition_name: str | None = None
    partition_by: str | None = None
    gather_by: str | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def partition(self) -> Column:
        if self.partition_by is None:
            return F.lit(_DEFAULT_PARTITION)
        return F.expr(f"coalesce(string({self.partition_by}), 'none')")


FLAT_LAYOUT = Layout()
# Unpartitioned and sorted by date, so scans with a date filter can skip most files.
DATE_CLUSTERED_LAYOUT = Layout(gather_by="date")


def get_period_layout(spark: SparkSession, date_col: str = "date") -> Layout:
    """Return a layout partitioned by the year, month or week of `date_col`, per the session config."""
    period = partition_period(spark)
    return Layout(
        period,
        f"year({date_col})" if period == "year" else f"trunc({date_col}, '{period}')",
        date_col,
    )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema and the data directories of each partition.

    Upserts are merge-on-read and leave those directories unchanged. Reads exclude base rows that match
    a key table in `replaced` and add the rows in `corrections`.
    """

    schema: dict
    layout: Layout
    folders: dict[str, list[str]]
    replaced: dict[str, TableVersion] = field(default_factory=dict)
    corrections: TableVersion | None = None
    upserts: int = 0

    @classmethod
    def parsed(cls, metadata: dict) -> TableVersion:
        nested_fields = {
            "layout": Layout(**metadata["layout"]),
            "replaced": {
                key: cls.parsed(entry)
                for key, entry in metadata.get("replaced", {}).items()
            },
            "corrections": metadata.get("corrections")
            and cls.parsed(metadata["corrections"]),
        }
        return cls(**metadata | nested_fields)

    def without(self, partitions: Collection[str]) -> TableVersion:
        remaining_folders = {
            key: paths for key, paths in self.folders.items() if key not in partitions
        }
        return replace(self, folders=remaining_folders)

    def only(self, partitions: Collection[str]) -> TableVersion:
        return self.without(self.folders.keys() - set(partitions))

    def added_to(self, base: TableVersion | None) -> TableVersion:
        folders = dict(base.folders) if base else {}
        for key, paths in self.folders.items():
            folders[key] = folders.get(key, []) + paths
        return replace(base or self, folders=folders)

    def paths(self) -> list[str]:
        delta_paths = [
            delta.paths()
            for delta in (*self.replaced.values(), self.corrections)
            if delta
        ]
        return [
            path for paths in (*self.folders.values(), *delta_paths) for path in paths
        ]


class Dataset:
    """A snapshot of the tables under a path, taken when opened and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.commits, self.versions, self.progress = self._newest_commit(0)
        self._in_use_before: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self.versions

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.versions[name])

    def read(self, version: TableVersion) -> DataFrame:
        """Read a committed or staged table version using its stored schema."""
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        reader = reader.format(version.layout.file_format)
        paths = [
            f"{self.path}/{path}"
            for paths in version.folders.values()
            for path in paths
        ]
        df = reader.options(**version.layout.options).load(paths)
        for keys_df in map(self.read, version.replaced.values()):
            df = _exclude_keys(df, keys_df)
        if version.corrections:
            df = df.unionByName(
                self.read(version.corrections), allowMissingColumns=True
            )
        return df

    def _write(
        self, name: str, df: DataFrame, layout: Layout, sort_cols: Sequence[Column]
    ) -> str:
        folder = self._folder.reserve(f"data/{name}")
        partition_cols = [layout.partition_name] if layout.partition_by else []
        if partition_cols:
            df = df.withColumn(layout.partition_name, layout.partition())
        if sort_cols:
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        elif layout.gather_by:
            df = df.hint("rebalance", layout.gather_by).sortWithinPartitions(
                *partition_cols, layout.gather_by
            )
        codec_options = (
            {"compression": PARQUET_CODEC} if layout.file_format == "parquet" else {}
        )
        writer = df.write.format(layout.file_format).options(
            **codec_options | layout.options
        )
        writer.partitionBy(*partition_cols).save(f"{self.path}/{folder}")
        return folder

    def stage(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = FLAT_LAYOUT,
        sort_cols: Sequence[Column] = (),
    ) -> TableVersion:
        """Write `df` as an uncommitted table version, sorting each file by `sort_cols`."""
        folder = self._write(name, df, layout, sort_cols)
        schema = df.schema.jsonValue()
        if not layout.partition_by:
            return TableVersion(schema, layout, {_DEFAULT_PARTITION: [folder]})
        partition_dirs = [
            child for child in self._folder.names_in(folder) if "=" in child
        ]
        folders = {
            child.partition("=")[2]: [f"{folder}/{child}"] for child in partition_dirs
        }
        return TableVersion(schema, layout, folders)

    def stage_routed(
        self, df: DataFrame, route_expr: str, table_columns: Mapping[str, Sequence[str]]
    ) -> dict[str, TableVersion]:
        """Stage several tables in one pass.

        The SQL expression `route_expr` gives each row's target table; `table_columns` lists each table's columns.
        """
        staged = self.stage(
            "-and-".join(table_columns), df, Layout("table", route_expr)
        )
        return {
            name: TableVersion(
                StructType([df.schema[column] for column in columns]).jsonValue(),
                FLAT_LAYOUT,
                {_DEFAULT_PARTITION: staged.folders.get(name, [])},
            )
            for name, columns in table_columns.items()
        }

    def stage_append(
        self, name: str, df: DataFrame, layout: Layout = FLAT_LAYOUT
    ) -> TableVersion:
        """Stage an append of `df` to the table. `layout` applies only if the table is new."""
        current = self.versions.get(name)
        return self.stage(name, df, current.layout if current else layout).added_to(
            current
        )

    def stage_upsert(
        self,
        name: str,
        df: DataFrame,
        keys_df: DataFrame,
        layout: Layout = FLAT_LAYOUT,
        *,
        rebalance: bool = True,
    ) -> TableVersion:
        """Stage an upsert that replaces all rows matching `keys_df` with `df`.

        Only the accumulated deltas (replaced keys and corrected rows) are written. They are periodically
        merged into the base table to keep reads cheap. `layout` applies only if the table is new. `rebalance`
        shuffles the corrections into fewer files, which is only worthwhile when there are few corrections.
        """
        if name not in self:
            return self.stage(name, df, layout)
        current = self.versions[name]
        key_spec = ",".join(keys_df.columns)
        if current.corrections:
            retained_df = _exclude_keys(self.read(current.corrections), keys_df)
            df = retained_df.unionByName(df, allowMissingColumns=True)
        if key_spec in current.replaced:
            keys_df = keys_df.union(self.read(current.replaced[key_spec]))
        corrections, replaced_keys = run_concurrently(
            self.spark,
            lambda: self.stage(name, df.hint("rebalance") if rebalance else df),
            lambda: self.stage(f"{name}-keys", keys_df.distinct()),
        )
        changes = {
            "replaced": current.replaced | {key_spec: replaced_keys},
            "corrections": corrections,
        }
        version = replace(current, **changes, upserts=current.upserts + 1)
        return (
            self.stage(name, self.read(version), current.layout)
            if self._is_due(version)
            else version
        )

    def _is_due(self, version: TableVersion) -> bool:
        if version.upserts % _UPSERTS_PER_FOLD:
            return False
        delta_count = sum(
            self.read(delta).count()
            for delta in (*version.replaced.values(), version.corrections)
        )
        base_df = self.read(replace(version, replaced={}, corrections=None))
        return delta_count >= _FOLD_SHARE * base_df.count()

    def compacted(
        self, name: str, version: TableVersion, max_folders: int = 64
    ) -> TableVersion:
        """Compact partitions that span more than `max_folders` directories and return the resulting version."""
        fragmented_partitions = [
            key for key, paths in version.folders.items() if len(paths) > max_folders
        ]
        if not fragmented_partitions:
            return version
        compacted_version = self.stage(
            name, self.read(version.only(fragmented_partitions)), version.layout
        )
        return compacted_version.added_to(version.without(fragmented_partitions))

    def commit(
        self,
        tables: Mapping[str, TableVersion | None],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically publish the staged versions and record progress. A version of None drops the table."""
        with _COMMIT_LOCK:
            commit_id, versions, saved_progress = self._newest_commit(self.commits)
            conflicts = [
                name for name in tables if versions.get(name) != self.versions.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"{', '.join(conflicts)} changed in {self.path}"
                )
            table_metadata = {
                name: asdict(version)
                for name, version in {**versions, **tables}.items()
                if version
            }
            manifest = {
                "tables": table_metadata,
                "progress": {**saved_progress, **(progress or {})},
            }
            self._folder.publish_text(_commit_file(commit_id + 1), json.dumps(manifest))
            self.commits, self._in_use_before = commit_id + 1, self._in_use()
            self.versions = {
                name: version
                for name, version in {**self.versions, **tables}.items()
                if version
            }
            self.progress = {**self.progress, **(progress or {})}

    def replace(
        self, name: str, df: DataFrame, layout: Layout = FLAT_LAYOUT
    ) -> DataFrame:
        """Overwrite a table, wait for the write and return the committed rows."""
        self.commit({name: self.stage(name, df, layout)})
        return self[name]

    def expose(
        self,
        path: str,
        df: DataFrame,
        layout: Layout = FLAT_LAYOUT,
        sort_cols: Sequence[Column] = (),
    ) -> None:
        """Export `df` to a fixed path in the dataset, for readers that do not use this library.

        The data is staged and then renamed into place. Any previous contents are moved to an unused directory.
        """
        staging_dir = self._write("exposed", df, layout, sort_cols)
        if self._folder.has(path):
            self._folder.move(path, unique_name("data/retired"))
        self._folder.move(staging_dir, path)

    def _in_use(self) -> set[str]:
        return {
            "/".join(path.split("/")[:2])
            for version in self.versions.values()
            for path in version.paths()
        }

    def unused_folders(self) -> list[str]:
        """List directories left by superseded versions and aborted runs. Includes data staged by running jobs."""
        data_dirs = self._folder.names_in("data") if self._folder.has("data") else []
        return sorted(
            f"{self.path}/{name}"
            for name in {f"data/{name}" for name in data_dirs} - self._in_use()
        )

    def discard_superseded(self) -> None:
        """Delete directories staged by this instance, unless the latest or previous commit references them."""
        self._folder.discard_reserved(keep=self._in_use() | self._in_use_before)

    def _newest_commit(
        self, commit_id: int
    ) -> tuple[int, dict[str, TableVersion], dict[str, Any]]:
        # Commit IDs are contiguous, so exponential search finds the latest without a directory listing.
        step = 1
        while step:
            if self._folder.has(_commit_file(commit_id + step)):
                commit_id, step = commit_id + step, step * 2
            else:
                step //= 2
        if not commit_id:
            return 0, {}, {}
        manifest = json.loads(self._folder.read_text(_commit_file(commit_id)))
        versions = {
            name: TableVersion.parsed(metadata)
            for name, metadata in manifest["tables"].items()
        }
        return commit_id, versions, manifest["progress"]


def _commit_file(commit_id: int) -> str:
    return f"_commits/{commit_id:010d}.json"


def _exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` against `keys_df`, or return `df` unchanged if it is missing a key column."""
    if not set(keys_df.columns) <= set(df.columns):
        return df
    return df.join(keys_df, keys_df.columns, "left_anti").select(df.columns)


def open_target(spark: SparkSession, target: str | None) -> Dataset:
    """Open a job's target dataset, which is created on first write.

    `target` is a path, or `dev` or `prod` to use the path in `spark.forecourt.target.dev` or `.prod`.
    If None, the job does a dry run against a temporary dataset that is deleted when the application exits.
    """
    if target is None:
        return Dataset(spark, create_scratch_folder(spark))
    if target in TARGETS:
        config_key = f"spark.forecourt.target.{target}"
        target = spark.conf.get(config_key, None)
        if not target:
            raise ValueError(f"Set {config_key} to the path of that target.")
    return Dataset(spark, target)
