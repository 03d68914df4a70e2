"""Deterministic stratified samples of the long table, for manual checks against the publications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.graph import PriceModels
from forecourt.models.long_table import LONG_COLUMNS
from forecourt.operators.groups import join_group_stats, first_rows
from forecourt.sources.dataset import PARQUET_CODEC
from forecourt.sources.scratch import materialize

_STRATUM_KEY = ["country_code", "year"]


def _compute_stratum_thresholds(
    df: DataFrame, row_hash: Column, size: int
) -> DataFrame:
    """Compute each stratum's row count and an upper bound (`last_lot`) on its `size` smallest hashes.

    Hashes are split into `size` buckets. The bucket minimums are `size` distinct hashes, so their maximum
    is a valid bound. The bound is null for a stratum with an empty bucket.
    """
    buckets = df.groupBy(*_STRATUM_KEY, F.pmod(row_hash, F.lit(max(size, 1))))
    return (
        buckets.agg(F.count("*").alias("pile_rows"), F.min(row_hash).alias("lowest"))
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.sum("pile_rows").alias("stratum_rows"),
            F.when(F.count("*") >= size, F.max("lowest")).alias("last_lot"),
        )
    )


def sample_strata(long_prices: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to `size` rows per country and year, with the stratum's row count in `stratum_rows`.

    The rows with the smallest content hashes are selected, so all rows are equally likely and
    neither row order nor task retries affect the sample. Only the few candidate rows within the
    stratum's hash threshold are sorted.
    """
    materialized = materialize(
        long_prices, free_shuffles=True, compression=PARQUET_CODEC
    )
    df = materialized.withColumn("year", F.year("date"))
    row_hash = F.xxhash64(F.lit(seed), *LONG_COLUMNS)
    with_thresholds = join_group_stats(
        df,
        _compute_stratum_thresholds(df, row_hash, size).hint("shuffle_hash"),
        _STRATUM_KEY,
    ).withColumn("lot", row_hash)
    candidates = with_thresholds.filter("(lot > last_lot) IS NOT TRUE")
    return first_rows(candidates, _STRATUM_KEY, ["lot", *LONG_COLUMNS], size).select(
        *LONG_COLUMNS, "stratum_rows"
    )


def audit_sample(
    spark: SparkSession, source_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of long-table rows per country and year."""
    return sample_strata(
        PriceModels.of(spark, source_dir).with_counted_lookup().long_prices, size, seed
    )
