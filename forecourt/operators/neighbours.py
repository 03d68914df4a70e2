"""Approximate nearest neighbours, with a bounded number of comparisons per point and iteration.

Points are sorted along several space-filling curves over random projections, and each ordering is split into
fixed-size buckets. The nearest candidates from those buckets are then refined by checking neighbours of
neighbours (NN-Descent; Dong, Charikar and Li, 2011). All distances are computed in Spark.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.groups import first_rows
from forecourt.operators.ordered import scan, preceding_sum
from forecourt.operators.parallel import repartition_for_compute
from forecourt.sources.scratch import materialize

CURVES, BUCKET_SIZE = 4, 32
_CURVE_BITS, _CURVE_AXES = 60, 12
# Keep this many more neighbours per point than requested, to improve recall.
_EXTRA_NEIGHBOURS = 7
# Stop once an iteration replaces no more than this fraction of the neighbours.
_CONVERGENCE_THRESHOLD = 0.02


def distance_sql(left: str, right: str, num_dims: int) -> str:
    return f"sqrt({' + '.join(f'pow({left}[{dim}] - {right}[{dim}], 2)' for dim in range(num_dims))})"


def _z_order_index(seed: int, centre: np.ndarray, scale: float) -> Column:
    """Compute a point's Z-order index by interleaving the bits of its coordinates in a random basis."""
    rng = np.random.default_rng(seed)
    basis = (
        np.linalg.qr(rng.normal(size=(len(centre), len(centre)))).Q[:_CURVE_AXES]
        / scale
    )
    bits_per_axis = min(_CURVE_BITS // len(basis), 30)
    axis_exprs = []
    for axis, direction in enumerate(basis):
        projection_sql = " + ".join(
            f"vector[{dim}] * {weight!r}D"
            for dim, weight in enumerate(direction.tolist())
        )
        shifted_sql = (
            f"{projection_sql} + {float(rng.normal(scale=0.5) - direction @ centre)!r}D"
        )
        # The arctangent gives fine resolution near the dense centre while keeping outliers in range.
        cell_sql = (
            f"bigint((atan({shifted_sql}) / pi() + 0.5) * {2**bits_per_axis - 1})"
        )
        spread_bits_sql = " | ".join(
            f"shiftleft(cell & {1 << bit}, {bit * (len(basis) - 1) + axis})"
            for bit in range(bits_per_axis)
        )
        axis_exprs.append(f"transform(array({cell_sql}), cell -> {spread_bits_sql})[0]")
    return F.expr(" | ".join(axis_exprs))


def generate_bucket_pairs(points_df: DataFrame, num_dims: int) -> DataFrame:
    """Pair each point (`id`) with every `neighbour` in its buckets, at most CURVES x BUCKET_SIZE per point."""
    quartiles = [
        F.percentile_approx(F.col("vector")[dim], [0.25, 0.5, 0.75])
        for dim in range(num_dims)
    ]
    q1, median, q3 = np.array(points_df.agg(*quartiles).first()).T
    z_indices = [
        _z_order_index(curve, median, float(np.mean(q3 - q1)) or 1.0)
        for curve in range(CURVES)
    ]
    indexed_df = points_df.select(
        "id", F.posexplode(F.array(*z_indices)).alias("curve", "position")
    )
    ranked_df = scan(
        indexed_df,
        ["curve"],
        ["position", "id"],
        hot=True,
        rank=preceding_sum(F.lit(1)),
    )
    buckets_df = ranked_df.groupBy("curve", F.expr(f"rank div {BUCKET_SIZE}")).agg(
        F.collect_list("id").alias("ids")
    )
    return buckets_df.select(
        F.explode("ids").alias("id"), F.explode("ids").alias("neighbour")
    )


def generate_two_hop_pairs(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Pair points within two hops of each other, using forward edges and up to `k` reverse edges per point."""
    reverse_edges_df = first_rows(
        neighbours_df, ["neighbour"], ["distance", "id"], k
    ).select("neighbour", "id")
    neighbourhoods = (
        neighbours_df.select("id", "neighbour").union(reverse_edges_df).groupBy("id")
    )
    neighbourhoods = neighbourhoods.agg(
        F.array_append(F.collect_set("neighbour"), F.col("id")).alias("ids")
    )
    return neighbourhoods.select(
        F.explode("ids").alias("id"), F.explode("ids").alias("neighbour")
    )


def _keep_nearest(
    pairs_df: DataFrame, points_df: DataFrame, num_dims: int, k: int
) -> DataFrame:
    distinct_pairs_df = repartition_for_compute(
        pairs_df.filter("id != neighbour"), "id"
    ).distinct()
    vectors_df = distinct_pairs_df.join(points_df, "id").join(
        points_df.toDF("neighbour", "other"), "neighbour"
    )
    distances_df = vectors_df.selectExpr(
        "id", "neighbour", f"{distance_sql('vector', 'other', num_dims)} AS distance"
    )
    return materialize(
        first_rows(distances_df, ["id"], ["distance", "neighbour"], k).drop("place")
    )


def _search_neighbours(points_df: DataFrame, k: int) -> DataFrame:
    """Find `k` approximate nearest neighbours per point. Iterations only improve them, so the loop terminates."""
    first_row = points_df.first()
    if first_row is None:
        return points_df.selectExpr("id", "id AS neighbour", "0D AS distance")
    num_dims = len(first_row.vector)
    neighbours_df = _keep_nearest(
        generate_bucket_pairs(points_df, num_dims), points_df, num_dims, k
    )
    change_threshold = _CONVERGENCE_THRESHOLD * neighbours_df.count()
    while True:
        previous_df = neighbours_df
        neighbours_df = _keep_nearest(
            generate_two_hop_pairs(neighbours_df, k), points_df, num_dims, k
        )
        if (
            neighbours_df.join(previous_df, ["id", "neighbour"], "left_anti").count()
            <= change_threshold
        ):
            return neighbours_df


def find_nearest_neighbours(points_df: DataFrame, k: int) -> DataFrame:
    """Return `id`, `place`, `neighbour` and exact Euclidean `distance` of the `k` approximate nearest neighbours.

    `points_df` must have a unique string `id` and a `vector`. Distance ties are broken by neighbour id.
    """
    # Only the first k + 1 points with the same vector can be selected as neighbours, so exclude the other
    # duplicates from the search. The retained points are also the neighbours of those duplicates.
    representatives_df = materialize(
        first_rows(points_df, ["vector"], ["id"], k + 1).select("id", "vector")
    )
    exact_matches_df = representatives_df.selectExpr(
        "vector", "id AS neighbour", "0D AS distance"
    )
    duplicate_pairs_df = (
        points_df.join(representatives_df, "id", "left_anti")
        .join(exact_matches_df, "vector")
        .drop("vector")
    )
    candidates_df = _search_neighbours(
        representatives_df, k + _EXTRA_NEIGHBOURS
    ).unionByName(duplicate_pairs_df)
    nearest_df = first_rows(candidates_df, ["id"], ["distance", "neighbour"], k)
    return nearest_df.select("id", "place", "neighbour", "distance")
