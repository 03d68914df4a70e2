"""Test the generic operators against brute force on skewed data, with and without skew handling."""

import random
from fractions import Fraction
from itertools import product
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators.clusters import k_means
from forecourt.operators.groups import (
    first_rows,
    has_skewed_group,
    get_latest_records,
    with_group_aggregates,
)
from forecourt.operators.neighbours import (
    BUCKET_SIZE,
    CURVES,
    generate_bucket_pairs,
    find_nearest_neighbours,
    generate_two_hop_pairs,
)
from forecourt.operators.ordered import (
    next_non_null,
    group_sum,
    previous_non_null,
    scan,
    preceding_sum,
)
from forecourt.operators.parallel import run_concurrently
from forecourt.operators.ranks import (
    compute_lower_medians,
    quantile,
    with_group_rank,
    build_frequency_table,
)
from tests.building import to_multiset, rows_of

parametrize_skew = pytest.mark.parametrize("hot", [False, True])

_rng = random.Random(1)
ROWS = [
    (
        _rng.choice(["big"] * 6 + ["a", "b", None]),
        step,
        _rng.choice([None, None, *range(9)]),
    )
    for step in range(400)
]


def group(key):
    return [
        (step, value)
        for row_key, step, value in ROWS
        if row_key == key and value is not None
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, step int, value int")


def make_points_df(spark, vectors):
    records = [(f"p{i:04d}", vector) for i, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(records, "id string, vector array<double>")


def test_skew_detection_depends_on_group_size_not_group_count(spark, setting):
    setting("spark.forecourt.maxGroupRows", 100)
    df = spark.range(1_000_000).selectExpr("id", "if(id < 500, NULL, id) AS lumpy")
    assert not has_skewed_group(df, ["id"])
    assert has_skewed_group(df, ["lumpy"])
    assert not has_skewed_group(df.limit(0), ["id"])


@parametrize_skew
@pytest.mark.parametrize("max_group_rows", [0, 100])
def test_group_aggregates_are_added_to_every_row_including_null_keys(
    rows, setting, hot, max_group_rows
):
    setting("spark.forecourt.maxGroupRows", max_group_rows)
    actual = with_group_aggregates(rows, ["key"], hot=hot, filled=F.count("value"))
    assert rows_of(actual) == to_multiset(*[(*row, len(group(row[0]))) for row in ROWS])


@parametrize_skew
def test_scan_computes_window_aggregates_across_entire_group(rows, hot):
    value_col = F.col("value")
    aggregates = {
        "before": preceding_sum(value_col),
        "total": group_sum(value_col),
        "last": previous_non_null(value_col),
        "next": next_non_null(value_col),
    }
    expected = []
    for key, step, current_value in ROWS:
        preceding = [value for other_step, value in group(key) if other_step < step]
        following = [value for other_step, value in group(key) if other_step > step]
        total = sum(value for _, value in group(key))
        expected.append(
            (
                key,
                step,
                current_value,
                sum(preceding),
                total,
                [None, *preceding][-1],
                [*following, None][0],
            )
        )
    assert rows_of(scan(rows, ["key"], ["step"], hot=hot, **aggregates)) == to_multiset(
        *expected
    )


@parametrize_skew
def test_ranks_and_quantiles_are_exact(rows, hot):
    non_null_df = rows.filter("value IS NOT NULL")
    for row in with_group_rank(non_null_df, ["key"], "value", hot=hot).collect():
        assert row["rank"] == 1 + sum(value < row.value for _, value in group(row.key))

    def compute_expected_quantile(key, probability):
        values = sorted(value for _, value in group(key))
        return key, values[ceil(probability * len(values)) - 1]

    keys = {key for key, _, _ in ROWS}
    p10 = Fraction(1, 10)
    deciles_df = (
        build_frequency_table(rows, ["key"], "value", hot=hot)
        .groupBy("key")
        .agg(quantile("value", p10))
    )
    assert rows_of(deciles_df) == to_multiset(
        *[compute_expected_quantile(key, p10) for key in keys]
    )
    medians_df = compute_lower_medians(rows, ["key"], "value", hot=hot)
    assert rows_of(medians_df) == to_multiset(
        *[compute_expected_quantile(key, 0.5) for key in keys]
    )


def test_selects_latest_and_first_rows_per_key(rows):
    assert rows_of(get_latest_records(rows, ["key"], ["step"])) == to_multiset(
        *{row[0]: row for row in ROWS}.values()
    )
    first_by_key = {row[0]: (*row, 1) for row in reversed(ROWS)}
    assert rows_of(first_rows(rows, ["key"], ["step"], 1)) == to_multiset(
        *first_by_key.values()
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("count", "recall"), [(1, 1), (2, 1), (5, 1), (100, 1), (900, 0.995)]
)
def test_nearest_neighbours_match_brute_force(spark, count, recall):
    vectors = np.random.default_rng(3).normal(size=(count, 4))
    # A third of the points are duplicates, half share a coordinate and one is an outlier.
    vectors[::3], vectors[::2, 0], vectors[-1] = 0, 0, 50
    expected = []
    for i, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        nearest = [j for j in distances.argsort(kind="stable") if j != i][:5]
        expected += [
            (f"p{i:04d}", rank, f"p{j:04d}", pytest.approx(distances[j]))
            for rank, j in enumerate(nearest, 1)
        ]
    actual = find_nearest_neighbours(make_points_df(spark, vectors), 5).collect()
    assert sum(
        tuple(row) == expected_row
        for row, expected_row in zip(sorted(actual), expected, strict=True)
    ) >= recall * len(expected)


def test_neighbour_search_has_bounded_candidates_and_high_recall_in_twelve_dimensions(
    spark,
):
    vectors = np.random.default_rng(4).standard_t(4, size=(6000, 12))
    points_df = make_points_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(points_df, 5)
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in vectors
    ]
    assert (
        sum(
            row.distance <= kth_distances[int(row.id[1:])] + 1e-9
            for row in neighbours_df.collect()
        )
        > 0.95 * 5 * 6000
    )
    assert (
        generate_bucket_pairs(points_df, 12)
        .groupBy("id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= CURVES * BUCKET_SIZE
    )
    assert generate_two_hop_pairs(neighbours_df, 5).count() <= 11**2 * 6000


def test_k_means_finds_global_optimum(spark):
    vectors = np.random.default_rng(5).normal(size=(8, 2))
    min_inertia = min(
        sum(
            vectors[labels == label].var(axis=0).sum() * sum(labels == label)
            for label in set(labels)
        )
        for labels in map(np.array, product(range(3), repeat=len(vectors)))
    )
    actual = k_means(make_points_df(spark, vectors), 3).collect()
    assert sum(row.distance**2 for row in actual) == pytest.approx(min_inertia)


def test_k_means_isolates_outlier_regardless_of_row_order(spark):
    centroids = np.repeat([[0, 0], [30, 0], [9000, 9000]], [1500, 1500, 1], axis=0)
    points_df = make_points_df(
        spark, centroids + np.random.default_rng(6).normal(size=centroids.shape)
    )
    for input_df in (
        points_df,
        points_df.repartition(5).sortWithinPartitions("vector"),
    ):
        actual = sorted(k_means(input_df, 3).collect())
        assert [row.cluster for row in actual] == [1] * 1500 + [2] * 1500 + [3]


def test_k_means_cluster_count_does_not_exceed_distinct_points(spark):
    actual = sorted(
        k_means(
            make_points_df(spark, np.array([[0.1], [0.7], [0.1], [0.1]])), 5
        ).collect()
    )
    assert [row.cluster for row in actual] == [1, 2, 1, 1]
    assert max(row.distance for row in actual) < 1e-12
