"""Upsample and downsample documents so that each source reaches its target share of the word count.

Uses only built-in Spark SQL functions and supports any number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    WORD_PATTERN,
    unused_column_name,
    uniform,
    text_or_empty,
    join_lookup,
)
from forecourt.operators.groups import join_group_stats
from forecourt.operators.ordered import scan, preceding_sum
from forecourt.sources.scratch import materialize


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = docs.select(F.isnull("source").alias("nameless"), "source").distinct()
    indexed = scan(
        sources, [], ["nameless", "source"], hot=True, place=preceding_sum(F.lit(1))
    )
    weights = F.lit([float(weight) for weight in cycle])
    return indexed.select(
        "source",
        F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's size, target size and sampling rate.

    The shortfall of capped sources is redistributed to the others by weight until no more sources hit their cap.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_group_stats(totals, valid_weights, ["source"]).fillna({"weight": 0.0})
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_repeats)
    budget = F.sum("source_size") * share
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > capacity
        remaining_budget = budget - F.sum(F.when(is_capped, capacity).otherwise(0))
        size_per_weight_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        capped_count, next_size_per_weight = sources.agg(
            F.count_if(is_capped), size_per_weight_expr
        ).first()
        if capped_count == prev_capped_count or next_size_per_weight is None:
            break
        size_per_weight = max(size_per_weight, next_size_per_weight)
        prev_capped_count = capped_count
    target = F.least(weight * size_per_weight, capacity)
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _copy_count(seed: Column) -> Column:
    """Round `rate` stochastically: take its floor and add one with probability equal to its fractional part."""
    base_copies = F.floor("rate")
    return base_copies + (
        uniform(seed.cast("bigint"), "doc_id", "size") < F.col("rate") - base_copies
    ).cast("bigint")


def _add_best_seed(
    doc_sizes: DataFrame, targets: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add the `seed` that brings each source's sampled size closest to its target."""

    def score_seed(seed: int) -> Column:
        abs_error = F.abs(
            F.sum(_copy_count(F.lit(seed)) * F.col("size")) - F.col("target")
        )
        return F.struct(abs_error.alias("miss"), F.lit(seed).alias("seed"))

    best_seed = F.array_min(F.array(*map(score_seed, seeds))).seed
    return (
        join_group_stats(doc_sizes, targets, ["source"])
        .groupBy(targets.columns)
        .agg(best_seed.alias("seed"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3,
    seeds: Sequence[int] = range(48),
    size: Column | None = None,
) -> DataFrame:
    """Add each document's `size` and number of `copies`, and its source's `source_size`, `target` and `rate`.

    A budget of `share` times the total size is allocated to sources by `weights` (`source`, `weight`), with
    each target capped at `max_repeats` times the source's size. `size` defaults to the word count. Fractional
    copies are sampled by hashing a seed, the id and the size, so results are deterministic. A few long
    documents can push a small source far off target, so each source uses whichever of the `seeds` gets closest.

    Null and empty texts have size 0, and long texts are not truncated. A null source is treated like any
    other. Sources with no words or no positive weight get no copies; if a source has several weights, the
    largest is used. Rows with equal or null ids and equal sizes get the same random draw. Empty input returns
    no rows. Other columns pass through.
    """
    docs_with_size = docs.withColumn(
        "size", F.zeroifnull(word_count() if size is None else size).cast("bigint")
    )
    doc_sizes = materialize(docs_with_size.select("doc_id", "source", "size"))
    sources = materialize(
        _add_best_seed(
            doc_sizes, _compute_targets(doc_sizes, weights, share, max_repeats), seeds
        )
    )
    seed_col = unused_column_name(docs, "seed")
    docs_with_rate = join_lookup(
        docs_with_size,
        sources.withColumnRenamed("seed", seed_col),
        {"source": F.col("source")},
    )
    return docs_with_rate.withColumn("copies", _copy_count(F.col(seed_col))).drop(
        seed_col
    )


def emit_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, numbered from 1 in `copy`."""
    return mix_plan.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the corpus resampled by source weight. `options` are passed to `plan_mix`."""
    return emit_copies(plan_mix(docs, weights, **options))
