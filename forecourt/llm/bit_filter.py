"""A size-bounded Bloom filter that drops most non-matching hashes before they become Spark rows in a join."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1,024 bits per hash, capped at 32 MB. A fuller filter only sends more false positives to the join.
_WORDS_PER_HASH, _MAX_WORDS = 16, 1 << 22


def build_bloom_filter(df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test on the `hash` column of a materialized DataFrame, for use on executors."""
    n_words = min(1 << (df.count() * _WORDS_PER_HASH).bit_length(), _MAX_WORDS)
    by_word = df.groupBy(F.expr(f"shiftright(hash, 6) & {n_words - 1}"))
    word_indices, bitmasks = (
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))")).toArrow().columns
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[word_indices.to_numpy()] = bitmasks.to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)
    return (
        lambda hashes: (
            broadcast_bitset.value[(hashes >> 6) & (n_words - 1)] >> (hashes & 63)
        )
        & 1
        != 0
    )
