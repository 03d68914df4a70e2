"""Skew-aware group aggregations.

A window is the cheapest way to compute within groups, but it processes each group in a single task.
When group size is unbounded, callers check `has_skewed_group` and pass the result as `hot`; the
operators then use a plan that spreads skewed groups across tasks. Both plans return the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import max_group_rows
from forecourt.sources.scratch import materialize

_HASH_BUCKETS = 4096
_MAX_BROADCAST_ROWS = 1_000_000
_BITMAP_WORDS = 1 << 20


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group may be too large for one task.

    Only the key columns are read, and they are counted into a fixed number of hash buckets, so the
    shuffle is minimal. A skewed group shows up as a bucket count far above the average.
    """
    bucket_counts_df = df.groupBy(
        F.expr(f"pmod(hash({', '.join(keys)}), {_HASH_BUCKETS})")
    ).count()
    sizes = [size for _, size in bucket_counts_df.collect()]
    return max(sizes, default=0) - sum(sizes) / _HASH_BUCKETS > max_group_rows(
        df.sparkSession
    )


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    filled: Sequence[str] = (),
) -> DataFrame:
    """Join per-group stats back to the rows using null-safe equality.

    Null-safe keys also give an aggregated `stats_df` its own exchange. Adaptive query execution (AQE)
    needs that to split a skewed key across tasks when the stats are too large to broadcast.
    List non-nullable keys in `filled` so that filters on them can be pushed down to the stats too.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.expr(f"{key} {'=' if key in filled else '<=>'} {alias}")
        for key, alias in key_aliases.items()
    ]
    return df.join(stats_df.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small, otherwise a shuffle hash join, to avoid a sort.

    This triggers a count, so `df` should be narrow and materialized.
    """
    return df.hint("broadcast" if df.count() <= _MAX_BROADCAST_ROWS else "shuffle_hash")


def flag_candidate_rows(
    tables: Sequence[DataFrame], groups_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add a `suspect` flag to each table, true for all rows of the given groups. False positives are possible.

    The tables are not shuffled. Each group sets one bit in a bounded, single-hash Bloom filter, which is
    materialized eagerly and broadcast; more groups only raise the false positive rate.
    """
    hashed_groups_df, *hashed_tables = (
        df.withColumn("_hash", F.xxhash64(*keys)) for df in (groups_df, *tables)
    )
    word_index = F.expr(f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS})")
    bitmask_sql = "shiftleft(1L, int(_hash & 63))"
    bitmap_df = F.broadcast(
        materialize(
            hashed_groups_df.groupBy(word_index.alias("_word")).agg(
                F.expr(f"bit_or({bitmask_sql}) AS _bits")
            )
        )
    )
    select_exprs = [
        "* EXCEPT (_hash, _word, _bits)",
        f"(zeroifnull(_bits) & {bitmask_sql}) <> 0 AS suspect",
    ]
    return [
        df.join(bitmap_df, word_index == F.col("_word"), "left").selectExpr(
            *select_exprs
        )
        for df in hashed_tables
    ]


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the keys and named aggregates of the groups that are too large for one task.

    There are few such groups. The result is materialized so that Spark knows it is small enough to broadcast.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups_df = df.groupBy(*keys).agg(F.count("*").alias("_size"), *agg_exprs)
    return materialize(
        groups_df.filter(F.col("_size") > max_group_rows(df.sparkSession)).drop("_size")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *, hot: bool, **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to each row. If `hot` is set, rows of skewed groups are not shuffled."""
    window_exprs = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_exprs)
    skewed_stats_df = find_skewed_groups(df, keys, **aggregates)
    non_skewed_df = join_group_stats(
        df, skewed_stats_df, keys, "left_anti"
    ).withColumns(window_exprs)
    return join_group_stats(df, skewed_stats_df, keys, "inner").unionByName(
        non_skewed_df
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the last row of each group by `order`, plus any `extra_aggregates` of the group.

    Using an aggregate rather than a window allows partial aggregation before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    grouped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_latest"), *extra_aggregates
    )
    return grouped_df.select("*", "_latest.*").drop("_latest")


def first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark also applies the window group limit before the shuffle, so no task receives a whole skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
