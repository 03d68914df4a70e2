"""Set similarity join with adaptive prefix filtering on the rarest tokens (Wang, Li and Feng, 2012).

Given a global token order, two sets that share `n` tokens share at least `m` within their first
`size - n + m`. `m` is chosen per set. Each set is a row of `node`, `size`, `members` (the number of documents
it represents), `tokens` (those that also occur in other sets, rarest first) and `prefix` (the prefix length).
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import from_list_array, parent_indices
from forecourt.operators.groups import join_group_stats
from forecourt.session import shuffle_partitions
from forecourt.sources.scratch import materialize

LIST_LENGTH, BAND_SETS = 16, 1024
_SMALL_BAND, _TILE = 64, ["crowd", "low", "high"]
_MAX_PREFIX_MATCHES = 8
# Per-token cost of verifying a candidate, measured in posting list entries.
_VERIFY_COST = 1 / 8
_USUAL_TOKENS, _MATRIX_COLUMNS = 512, 2048


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Return whether two sets with this overlap and combined size meet `threshold`. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def choose_prefix_length(token_frequencies: np.ndarray, needed: int) -> int:
    """Return the lowest-cost prefix length for a set, given its token frequencies and minimum overlap `needed`.

    A longer prefix scans more postings, but each additional required match is assumed to halve the number of
    candidates to verify.
    """
    min_length = len(token_frequencies) - needed + 1
    scan_costs = np.cumsum(token_frequencies - 1)[min_length - 1 :][
        :_MAX_PREFIX_MATCHES
    ]
    candidate_counts = scan_costs / 2.0 ** np.arange(len(scan_costs))
    return min_length + int(
        np.argmin(scan_costs + candidate_counts * len(token_frequencies) * _VERIFY_COST)
    )


def _nest_join_side(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    return df.select(
        *join_keys,
        F.struct(*[name for name in df.columns if name not in join_keys]).alias(side),
    )


def _find_short_list_links(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links by self-joining short posting lists, excluding pairs of sets that share a block."""
    postings = assignments.select(
        "node", "size", "shared", "unlisted", F.explode("listed").alias("token")
    )
    size_sum = F.col("a.size") + F.col("b.size")
    matches = (
        _nest_join_side(postings, "a", "token")
        .join(_nest_join_side(postings, "b", "token"), "token")
        .filter("a.node < b.node")
    )
    match_counts = (
        matches.filter(
            meets_jaccard_threshold(
                F.least("a.shared", "b.shared"), size_sum, threshold
            )
        )
        .groupBy("a", "b")
        .count()
    )
    is_candidate = meets_jaccard_threshold(
        F.col("count") + F.greatest("a.unlisted", "b.unlisted"), size_sum, threshold
    )
    pairs = match_counts.filter(is_candidate).select(
        F.col("a.node").alias("node"), F.col("b.node").alias("other")
    )

    full_sets = sets.select("node", "size", "members", "tokens", "crowds")
    pairs = pairs.join(_nest_join_side(full_sets, "a", "node"), "node")
    pairs = pairs.join(
        _nest_join_side(full_sets, "b", "node").withColumnRenamed("node", "other"),
        "other",
    )
    is_similar = meets_jaccard_threshold(
        F.size(F.array_intersect("a.tokens", "b.tokens")).cast("bigint"),
        size_sum,
        threshold,
    )
    verified_pairs = pairs.filter(
        ~F.arrays_overlap("a.crowds", "b.crowds") & is_similar
    )
    edge = F.struct("node", "other", F.col("b.members").alias("links"))
    self_loop = F.struct(
        F.col("other").alias("node"), "other", F.col("a.members").alias("links")
    )
    return verified_pairs.select(F.inline(F.array(edge, self_loop)))


def _count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between the `left` and `right` sets using matrix products."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if not counts.size:
        return counts
    rows = parent_indices([len(values) for values in left + right])
    _, elements, frequencies = np.unique(
        np.concatenate(left + right), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = rows[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(left) + len(right), min(_MATRIX_COLUMNS, is_shared.sum() - start)),
            np.float32,
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def _find_component_roots(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from `a` to `b`."""
    roots = np.arange(node_count)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Filter and verify pairs between two bands of a block, returning only a spanning forest and link counts."""
    block_id, low, high = (tile[name][0].as_py() for name in _TILE)
    node, size, members, prefix_lengths, band = (
        tile[name].to_numpy() for name in ("node", "size", "members", "prefix", "band")
    )
    tokens = from_list_array(tile["tokens"])
    prefixes = [token_set[:length] for token_set, length in zip(tokens, prefix_lengths)]
    suffix_lengths = np.array([len(token_set) for token_set in tokens]) - prefix_lengths
    earlier_blocks = [
        block_ids[block_ids < block_id] for block_ids in from_list_array(tile["crowds"])
    ]

    def count_shared(
        sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return _count_overlaps([sets[i] for i in left], [sets[i] for i in right])

    left, right = np.flatnonzero(band == low), np.flatnonzero(band == high)
    max_overlap = count_shared(prefixes, left, right) + np.maximum.outer(
        suffix_lengths[left], suffix_lengths[right]
    )
    is_candidate = meets_jaccard_threshold(
        max_overlap, np.add.outer(size[left], size[right]), threshold
    )
    is_candidate &= count_shared(earlier_blocks, left, right) == 0
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left, right = left[row_mask], right[column_mask]
    is_similar = meets_jaccard_threshold(
        count_shared(tokens, left, right),
        np.add.outer(size[left], size[right]),
        threshold,
    )
    left_indices, right_indices = np.nonzero(
        is_candidate[row_mask][:, column_mask] & is_similar
    )
    a, b = left[left_indices], right[right_indices]
    links = (
        np.bincount(a, members[b], len(tile)) + np.bincount(b, members[a], len(tile))
    ).astype(np.int64)
    return pa.table(
        {
            "node": node,
            "other": node[_find_component_roots(len(tile), a, b)],
            "links": links,
        }
    ).filter(links > 0)


def _find_block_links(
    sets: DataFrame, threshold: Fraction, sets_per_band: int
) -> DataFrame:
    """Find links within blocks, counting each link only in the first block that contains both of its sets."""
    block_members = sets.withColumn("crowd", F.explode("crowds"))
    num_tasks = shuffle_partitions(sets.sparkSession)
    # Each set is replicated once per band, so use small bands only until there is a tile for every task.
    load = F.sum(F.greatest(F.col("size") / _USUAL_TOKENS, F.lit(1)))
    min_bands = F.least(F.ceil(load / _SMALL_BAND), F.lit(math.isqrt(2 * num_tasks)))
    bands = block_members.groupBy("crowd").agg(
        F.greatest(F.ceil(load / sets_per_band), min_bands).alias("bands")
    )
    banded = join_group_stats(block_members, bands, ["crowd"]).withColumn(
        "band", F.pmod(F.xxhash64("node"), "bands")
    )
    replicated = banded.withColumn(
        "opposite", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("band", "opposite"), "high": F.greatest("band", "opposite")}
    )
    partition_id = F.expr(
        f"int(pmod(hash(crowd) + high * (high + 1) div 2 + low, {num_tasks}))"
    )
    by_tile = (
        tiles.withColumn("task", partition_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", *_TILE)
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    return by_tile.applyInArrow(find_links, "node bigint, other bigint, links bigint")


def _assign_blocks(
    sets: DataFrame, threshold: Fraction, max_list_length: int
) -> DataFrame:
    """Assign blocks (`crowds`) and short-posting-list tokens (`listed`) to sets with overlapping prefixes.

    From their first shared token onwards, two similar sets must both have enough tokens to reach the required
    overlap. A token therefore assigns a set to a block only if enough tokens remain to match the smallest
    eligible set in its posting list. `unlisted` counts the tokens not covered by the short posting lists.
    """
    shared_count = F.size("tokens").cast("bigint").alias("shared")
    prefix_tokens = F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias(
        "position", "token"
    )
    postings = sets.select("node", "size", "prefix", shared_count, prefix_tokens)
    remaining = F.col("shared") - F.col("position")
    size = F.col("size")
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"),
        F.min("node").alias("least"),
        F.min(
            F.when(meets_jaccard_threshold(remaining, 2 * size, threshold), size)
        ).alias("smallest"),
    )
    is_frequent = F.col("length") > max_list_length
    block_id = F.when(
        is_frequent
        & meets_jaccard_threshold(remaining, size + F.col("smallest"), threshold),
        F.col("least"),
    )
    shared_postings = join_group_stats(
        postings, token_stats.filter("length > 1"), ["token"], "inner"
    )
    return shared_postings.groupBy("node", "size", "shared").agg(
        F.collect_set(block_id).alias("crowds"),
        F.collect_list(F.when(~is_frequent, F.col("token"))).alias("listed"),
        (F.col("shared") - F.max("prefix") + F.count_if(is_frequent)).alias("unlisted"),
    )


def find_similarity_links(
    sets: DataFrame,
    threshold: Fraction,
    max_list_length: int = LIST_LENGTH,
    sets_per_band: int = BAND_SETS,
) -> DataFrame:
    """Return edges (`node`, `other`) connecting all similar sets; a node's `links` sum to its match count.

    Tokens that occur in at most `max_list_length` prefixes use a self-join, which is linear in the total
    prefix length. Sets containing a more frequent token form a block identified by their smallest node, so the
    tokens of one near-duplicate cluster produce few blocks. Each block is split into bands of up to about
    `sets_per_band` sets, fewer if the sets are large, and a task holds two bands at a time. Neither setting
    changes the result.
    """
    assignments = materialize(_assign_blocks(sets, threshold, max_list_length))
    sets_with_blocks = sets.join(assignments.select("node", "crowds"), "node")
    short_list_links = materialize(
        _find_short_list_links(assignments, sets_with_blocks, threshold),
        free_shuffles=True,
    )
    return short_list_links.union(
        materialize(
            _find_block_links(sets_with_blocks, threshold, sets_per_band),
            free_shuffles=True,
        )
    )
