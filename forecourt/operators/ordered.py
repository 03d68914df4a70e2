"""Skew-aware running sums and lag/lead values within ordered groups.

Skewed groups are range-partitioned into slices of about equal size. The window function runs within
each slice, then across one summary row per slice, and the two results are merged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.groups import join_group_stats
from forecourt.operators.parallel import repartition_for_compute
from forecourt.session import shuffle_partitions
from forecourt.sources.scratch import materialize

# Use several slices per task to reduce imbalance from hash partitioning.
_SLICES_PER_TASK = 4
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowAggregate(NamedTuple):
    """A window aggregate that can be computed per slice and then merged.

    `over` evaluates it over a window and `summarise` reduces a slice to one row. `merge` combines a
    row's within-slice result with the cross-slice result, which is null if the group has only one slice.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> WindowAggregate:
    """Sum over the preceding rows of the group, or 0 if there are none."""
    return WindowAggregate(
        value.cast("bigint"),
        lambda name, window: F.zeroifnull(
            F.sum(name).over(window.rowsBetween(*_PRECEDING_FRAME))
        ),
        lambda name, _: F.sum(name),
        lambda within_slice, across_slices: within_slice + F.zeroifnull(across_slices),
    )


def group_sum(value: Column) -> WindowAggregate:
    """Sum over the whole group."""
    return WindowAggregate(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        lambda name, _: F.sum(name),
        lambda within_slice, across_slices: F.coalesce(across_slices, within_slice),
    )


def previous_non_null(value: Column) -> WindowAggregate:
    """Take the last non-null value from the preceding rows of the group."""
    return WindowAggregate(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda name, sort_key: F.max_by(name, F.when(F.isnotnull(name), sort_key)),
        F.coalesce,
    )


def next_non_null(value: Column) -> WindowAggregate:
    """Take the first non-null value from the following rows of the group."""
    return WindowAggregate(
        value,
        lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name, sort_key: F.min_by(name, F.when(F.isnotnull(name), sort_key)),
        F.coalesce,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    hot: bool,
    tasks: int = 1,
    **folds: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate in `folds`. `order` must be unique within each group.

    If `hot` is set for skewed input, `tasks` is the minimum number of tasks that process the slices.
    """
    input_columns = {name: f"_input_{name}" for name in folds}
    input_df = rows.withColumns(
        {input_columns[name]: aggregate.value for name, aggregate in folds.items()}
    )

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate.over(input_columns[name], window)
            for name, aggregate in folds.items()
        }

    if not hot:
        window_exprs = build_window_exprs(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumns(window_exprs).select(*rows.columns, *folds)

    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    num_slices = _SLICES_PER_TASK * max(tasks, shuffle_partitions(rows.sparkSession))
    partitioned_df = input_df.repartitionByRange(num_slices, *keys, *order)
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    sort_key = F.struct(*order)
    summaries_df = sliced_df.groupBy(*slice_keys).agg(
        *[
            aggregate.summarise(input_columns[name], sort_key).alias(
                input_columns[name]
            )
            for name, aggregate in folds.items()
        ]
    )
    cross_slice_exprs = build_window_exprs(Window.partitionBy(*keys).orderBy("_slice"))
    cross_slice_exprs["_pieces"] = F.count("*").over(Window.partitionBy(*keys))
    # Only a slice's first and last groups can span slices, so the broadcast has at most two rows per slice.
    cross_slice_df = F.broadcast(
        summaries_df.withColumns(cross_slice_exprs)
        .filter("_pieces > 1")
        .select(*slice_keys, *folds)
    )
    window_exprs = build_window_exprs(Window.partitionBy(*slice_keys).orderBy(*order))
    merged_exprs = [
        aggregate.merge(window_exprs[name], F.col(name)).alias(name)
        for name, aggregate in folds.items()
    ]
    repartitioned_df = (
        repartition_for_compute(sliced_df, *slice_keys, at_least=tasks)
        if tasks > 1
        else sliced_df
    )
    return join_group_stats(repartitioned_df, cross_slice_df, slice_keys).select(
        *rows.columns, *merged_exprs
    )
