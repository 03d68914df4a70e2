"""Salted many-to-many joins on keys that include a date.

Adaptive query execution detects skew by input size, so it misses keys that are small on each side but
produce m x n rows. For these keys, right rows are salted into buckets and left rows are replicated to each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.session import shuffle_partitions

ROWS_PER_SALT = 64
_SLOTS_PER_DATE, _LANES_PER_TASK = 256, 4


def _hash_slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(_SLOTS_PER_DATE)).alias("_slot")


def _compute_salt_counts(right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute salt counts for skewed keys. Keys share hash slots, so the number of dates bounds the broadcast."""
    skewed_keys_df = (
        right_df.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
    )
    max_salts = _LANES_PER_TASK * shuffle_partitions(right_df.sparkSession)
    num_salts = F.least(F.ceil(F.max("count") / ROWS_PER_SALT), F.lit(max_salts))
    return F.broadcast(
        skewed_keys_df.groupBy("date", _hash_slot(keys)).agg(num_salts.alias("_lanes"))
    )


def _with_salt_counts(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    salt_counts_df = _compute_salt_counts(right_df, keys)
    num_salts = F.coalesce("_lanes", F.lit(1))
    joined_dfs = [
        df.select("*", _hash_slot(keys)).join(salt_counts_df, ["date", "_slot"], "left")
        for df in (left_df, right_df)
    ]
    return [df.withColumn("_lanes", num_salts).drop("_slot") for df in joined_dfs]


def _join_on_salt(
    left_df: DataFrame, salted_right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    replicated_df = left_df.withColumn(
        "_lane", F.expr("explode(sequence(0, _lanes - 1))")
    )
    # Broadcasting either side would leave all salt buckets of a key in the task that read it.
    return replicated_df.join(
        salted_right_df.hint("shuffle_hash"), [*keys, "_lane"]
    ).drop("_lanes", "_lane")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a salted inner join on `keys`, which must include `date`. Assumes `right_df` has no duplicate rows."""
    left_df, right_with_counts_df = _with_salt_counts(left_df, right_df, keys)
    return _join_on_salt(
        left_df,
        right_with_counts_df.withColumn(
            "_lane", F.pmod(F.hash(*right_df.columns), "_lanes")
        ),
        keys,
    )


def salted_join_with_duplicates(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `salted_join`, but `right_df` may contain duplicate rows.

    Duplicates hash to the same salt, so their count is split across buckets and expanded after the join.
    """
    left_df, right_with_counts_df = _with_salt_counts(left_df, right_df, keys)
    non_skewed_df = right_with_counts_df.filter("_lanes = 1").selectExpr(
        *right_df.columns, "0L AS _lane", "1 AS _copies"
    )
    duplicate_counts_df = (
        right_with_counts_df.filter("_lanes > 1")
        .groupBy(right_with_counts_df.columns)
        .agg(F.count("*").alias("_count"))
    )
    salted_df = duplicate_counts_df.withColumn(
        "_turn", F.expr("explode(sequence(0, least(_count, _lanes) - 1))")
    ).select(
        *right_df.columns,
        F.pmod(F.hash(*right_df.columns) + F.col("_turn"), "_lanes").alias("_lane"),
        F.expr("int((_count - _turn - 1) div _lanes + 1) AS _copies"),
    )
    joined_df = _join_on_salt(left_df, non_skewed_df.unionByName(salted_df), keys)
    return joined_df.withColumn(
        "_copies", F.explode(F.array_repeat(F.lit(True), "_copies"))
    ).drop("_copies")
