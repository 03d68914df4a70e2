"""Test sketches, samples and models against brute-force results or held-out prices."""

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.estimation.clipping import compute_sigma_clipped_means
from forecourt.estimation.forecast import FORECASTS, forecast_weekly_prices
from forecourt.estimation.imputation import ESTIMATES, impute_missing_net_prices
from forecourt.estimation.levels import country_price_levels, estimate_price_levels
from forecourt.estimation.profiles import (
    cluster_country_profiles,
    similar_price_countries,
)
from forecourt.estimation.regimes import price_regime_breaks
from forecourt.estimation.regressions import implied_vat_and_excise
from forecourt.estimation.sampling import audit_sample, sample_strata
from forecourt.estimation.sketches import approx_column_profile, approx_price_quantiles
from forecourt.models.graph import harmonize_prices
from forecourt.models.long_table import LONG_COLUMNS
from forecourt.sources.dataset import Dataset
from forecourt.sources.tables import COUNTRIES, RAW_TABLES, WITH_TAXES, WO_TAXES
from tests.building import to_multiset, make_diesel_series, read_rows, rows_of, week
from tests.comparing import run_reference_query

SERIES_KEYS = ["country_code", "product"]
ROW_KEYS = [*SERIES_KEYS, "date"]


@pytest.fixture(scope="module")
def long_prices(rough_dir):
    pdf = run_reference_query(rough_dir, "long_prices").to_pandas()
    dates = pd.to_datetime(pdf["date"]).dt
    return pdf.assign(year=dates.year, month=dates.month)


@pytest.fixture(scope="module")
def quotes(rough_dir):
    pdf = run_reference_query(rough_dir, "recent_quotes").to_pandas()
    return pdf.astype({"price": float}).sort_values(ROW_KEYS)


@pytest.fixture(scope="module")
def net_prices(quotes):
    return quotes[~quotes["taxes"]]


def get_sorted_keys(pdf):
    return sorted(pdf[ROW_KEYS].itertuples(index=False, name=None))


def log_error(predicted, actual):
    return np.abs(np.log(predicted.astype(float) / actual.astype(float)))


def test_approx_quantiles_have_rank_error_within_one_percent(
    spark, rough_dir, long_prices
):
    positive_prices = long_prices[long_prices["price"] > 0].astype({"price": float})
    groups = dict(
        list(positive_prices.groupby(["product_name", "taxes", "year"])["price"])
    )
    for key, all_time_prices in positive_prices.groupby(["product_name", "taxes"])[
        "price"
    ]:
        groups[(*key, None)] = all_time_prices
    for row in approx_price_quantiles(spark, rough_dir).collect():
        prices = groups.pop((row.product_name, row.taxes, row.year))
        assert row.prices == len(prices)
        assert (float(row.min_price), float(row.max_price)) == (
            min(prices),
            max(prices),
        )
        for percentile in (5, 25, 50, 75, 95):
            estimate = row[f"p{percentile:02d}"]
            assert (prices < estimate).sum() <= (percentile + 1) / 100 * len(prices) + 1
            assert (prices <= estimate).sum() >= (percentile - 1) / 100 * len(
                prices
            ) - 1
    assert not groups


def test_column_profiles_are_close_to_exact_counts(spark, rough_dir):
    tables = {name: read_rows(rough_dir, name) for name in RAW_TABLES}
    profiles = approx_column_profile(spark, rough_dir).collect()
    assert len(profiles) == sum(len(rows[0]) for rows in tables.values())
    for profile in profiles:
        values = [row[profile.column_name] for row in tables[profile.source_table]]
        assert (profile.row_count, profile.filled) == (
            len(values),
            len(values) - values.count(None),
        )
        assert profile.distinct_values == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


def test_audit_sample_is_complete_unbiased_and_deterministic(
    spark, rough_dir, long_prices
):
    sample = rows_of(audit_sample(spark, rough_dir))
    reordered_df = (
        harmonize_prices(spark, rough_dir).repartition(3).sortWithinPartitions("price")
    )
    assert rows_of(sample_strata(reordered_df)) == sample
    assert set(sample.values()) == {1}

    strata = long_prices.groupby(["country_code", "year"], dropna=False)
    population = long_prices.assign(stratum_rows=strata["price"].transform("size"))
    is_sampled = (
        population[[*LONG_COLUMNS, "stratum_rows"]]
        .apply(tuple, axis=1)
        .isin(set(sample))
    )
    assert is_sampled.sum() == len(sample)
    residuals = population.assign(
        surplus=is_sampled - np.minimum(1, 5 / population["stratum_rows"])
    )
    assert (
        residuals.groupby(["country_code", "year"], dropna=False)["surplus"]
        .sum()
        .abs()
        .max()
        < 1e-6
    )
    for feature in ("product_name", "taxes", "month"):
        assert (
            residuals.groupby(feature)["surplus"].sum().abs().max()
            < 1.5 * len(sample) ** 0.5
        )


def test_clustering_converges_with_inertia_near_best_random_restart(spark, rough_dir):
    profiles = run_reference_query(rough_dir, "country_profiles").sort_by(
        "country_code"
    )
    vectors = np.array(profiles["profile"].to_pylist())
    actual = (
        cluster_country_profiles(spark, rough_dir).orderBy("country_code").toPandas()
    )
    assert actual["country_code"].to_list() == profiles["country_code"].to_pylist()
    assert list(actual["cluster"].unique()) == [1, 2, 3, 4, 5]

    def compute_centroid_distances(labels):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(vectors[:, None] - centroids, axis=2)

    np.testing.assert_allclose(
        actual["distance"],
        compute_centroid_distances(actual["cluster"]).min(axis=1),
        atol=1e-9,
    )
    for seed in range(100):
        initial_centroids = np.random.default_rng(seed).choice(
            vectors, 5, replace=False
        )
        distances = np.linalg.norm(vectors[:, None] - initial_centroids, axis=2)
        for _ in range(20):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        assert (actual["distance"] ** 2).sum() <= 1.05 * (
            distances.min(axis=1) ** 2
        ).sum()


def test_price_levels_match_least_squares_solution(spark, rough_dir, net_prices):
    known_codes = {row["country_code"] for row in read_rows(rough_dir, COUNTRIES)}
    prices = net_prices[net_prices["country_code"].isin(known_codes)]
    week_starts = prices["date"].map(lambda day: day - timedelta(day.weekday()))
    weekly_prices = (
        prices.assign(date=week_starts).groupby(ROW_KEYS, as_index=False)["price"].max()
    )
    actual = country_price_levels(spark, rough_dir).orderBy("country_code").toPandas()
    for product, rows in weekly_prices.groupby("product"):
        country_dummies, week_dummies = (
            pd.get_dummies(rows[name], dtype=float) for name in ("country_code", "date")
        )
        design = np.hstack([country_dummies, week_dummies])
        penalty = np.diag([1] * country_dummies.shape[1] + [0] * week_dummies.shape[1])
        effects = np.linalg.solve(
            design.T @ design + penalty, design.T @ np.log(rows["price"])
        )
        product_levels = actual[actual["product"] == product]
        assert (
            dict(zip(product_levels["country_code"], product_levels["weeks"]))
            == country_dummies.sum().to_dict()
        )
        np.testing.assert_allclose(
            product_levels["price_level"],
            np.exp(effects[: len(product_levels)]),
            rtol=1e-9,
        )


def test_price_levels_are_normalized_with_sparse_overlap_and_raise_on_non_convergence(
    spark,
):
    rng = np.random.default_rng(3)
    weeks_by_country = {
        "AA": range(8),
        "BB": range(4, 12),
        "CC": range(0, 12, 3),
        "alone": [900],
    }
    rows = [
        (code, product, 7 * week_number, float(rng.uniform(300, 900)))
        for product in ("diesel", "lpg")
        for code, week_numbers in weeks_by_country.items()
        for week_number in week_numbers
    ]
    weekly_df = spark.createDataFrame(
        rows, "country_code string, product string, day int, price double"
    )
    levels = (
        estimate_price_levels(weekly_df)
        .toPandas()
        .set_index(["product", "country_code"])["price_level"]
    )
    assert [
        levels["lpg"].prod(),
        levels["diesel"].prod(),
        levels["lpg", "alone"],
    ] == pytest.approx([1, 1, 1])
    with pytest.raises(ArithmeticError, match="within 2 passes"):
        estimate_price_levels(weekly_df, max_passes=2)


def test_sigma_clipping_keeps_identical_prices_and_prices_at_threshold(spark):
    cases = {
        "lone": [3.3],
        "equal": [0.1] * 30,
        "on the limit": [700.1] * 25 + [900.7] * 4,
        "two slips": [99.0, 101.0] * 10 + [150.0, 5000.0],
    }
    rows = [
        (week(0), name, price) for name, prices in cases.items() for price in prices
    ]
    actual = compute_sigma_clipped_means(
        spark.createDataFrame(rows, "date date, product string, price double")
    )
    assert rows_of(
        actual.selectExpr("product", "kept", "removed", "rounds", "int(clipped_mean)")
    ) == to_multiset(
        ("lone", 1, 0, 0, 3),
        ("equal", 30, 0, 0, 0),
        ("on the limit", 29, 0, 0, 727),
        ("two slips", 20, 2, 2, 100),
    )


def optimal_segmentation_cost(log_prices):
    min_costs = [0.0]
    for end in range(1, len(log_prices) + 1):
        candidate_costs = [
            min_costs[start] + log_prices[start:end].var() * (end - start)
            for start in range(end - 3)
        ]
        min_costs.append(min(candidate_costs, default=np.inf) + 0.05)
    return min_costs[-1]


def test_regimes_cover_each_series_at_minimum_cost(spark, rough_dir, net_prices):
    actual = (
        price_regime_breaks(spark, rough_dir)
        .orderBy("segment_no")
        .toPandas()
        .groupby(SERIES_KEYS)
    )
    assert actual.ngroups == net_prices.groupby(SERIES_KEYS).ngroups
    for key, series in net_prices.groupby(SERIES_KEYS):
        segments, log_prices = actual.get_group(key), np.log(series["price"].to_numpy())
        spans = list(pairwise([0, *segments["prices"].cumsum()]))
        assert spans[-1][1] == len(series)
        assert segments["segment_no"].to_list() == list(range(1, len(spans) + 1))
        assert segments["prices"].min() >= min(4, len(series))
        assert segments["first_date"].to_list() == [
            series["date"].iloc[start] for start, _ in spans
        ]
        assert segments["last_date"].to_list() == [
            series["date"].iloc[end - 1] for _, end in spans
        ]
        np.testing.assert_allclose(
            segments["level"],
            [np.exp(log_prices[slice(*span)].mean()) for span in spans],
        )
        if 4 <= len(series) <= 60:
            cost = sum(
                log_prices[start:end].var() * (end - start) + 0.05
                for start, end in spans
            )
            assert cost == pytest.approx(optimal_segmentation_cost(log_prices))


def test_price_shock_starts_new_regime_only_if_series_is_long_enough(spark, sources):
    rows = make_diesel_series(*[100] * 300, *[200] * 4) + make_diesel_series(
        1, 1, 1, 1, 9, 9, 9, code="BB"
    )
    actual = price_regime_breaks(
        spark, sources(raw_prices_2005_wo_taxes=rows + make_diesel_series(5, code="CC"))
    )
    assert rows_of(actual, "country_code", "prices") == to_multiset(
        ("AA", 300), ("AA", 4), ("BB", 7), ("CC", 1)
    )


def test_regression_recovers_vat_and_excise_despite_outlier(spark, sources):
    net = [400 + 7 * i for i in range(10)]
    gross = [(price + 300) * 1.25 for price in net]
    gross[3] *= 10
    source_dir = sources(
        **{WO_TAXES: make_diesel_series(*net), WITH_TAXES: make_diesel_series(*gross)}
    )
    (fit,) = implied_vat_and_excise(spark, source_dir).collect()
    assert (fit.dates, fit.vat_percent, fit.excise) == pytest.approx((9, 25, 300))


def test_forecasts_cover_last_year_and_beat_naive_baseline(
    spark, rough_dir, net_prices, target
):
    forecasts = forecast_weekly_prices(spark, rough_dir, target).toPandas()
    first_week = sorted({day - timedelta(day.weekday()) for day in net_prices["date"]})[
        -52
    ]
    with_prior_week = net_prices.merge(
        net_prices.assign(date=net_prices["date"] + timedelta(7)), on=ROW_KEYS
    )
    assert get_sorted_keys(forecasts) == get_sorted_keys(
        with_prior_week[with_prior_week["date"] >= first_week]
    )

    model_error, baseline_error = (
        log_error(forecasts[prediction_col], forecasts["actual"])
        .clip(upper=0.1)
        .mean(skipna=False)
        for prediction_col in ("forecast", "previous_price")
    )
    assert model_error < 0.95 * baseline_error
    score = Dataset(spark, target)[f"{FORECASTS}_score"].first()
    assert tuple(score) == pytest.approx((len(forecasts), model_error, baseline_error))


def test_forecasts_do_not_leak_same_day_or_future_prices(spark, small_dir, sources):
    rows = read_rows(small_dir, WO_TAXES)
    cutoff = week(5)
    overrides = {"diesel": "601", "lpg": "399"}
    perturbed_rows = [
        row | overrides if row["date"] and row["date"] >= cutoff else row
        for row in rows
    ]
    original_forecasts, perturbed_forecasts = (
        rows_of(
            forecast_weekly_prices(spark, source_dir).where(F.col("date") <= cutoff),
            *ROW_KEYS,
            "forecast",
        )
        for source_dir in (
            small_dir,
            sources(raw_prices_2005_wo_taxes=perturbed_rows[::-1]),
        )
    )
    assert len(original_forecasts) > 500 and original_forecasts <= perturbed_forecasts


def test_imputation_beats_nearest_price_and_ignores_held_out_prices(
    spark, rough_dir, quotes, sources, target
):
    imputed = (
        impute_missing_net_prices(spark, rough_dir, target)
        .orderBy(*ROW_KEYS)
        .toPandas()
    )
    train = quotes[~quotes["taxes"] & quotes["date"].map(lambda day: day.day > 3)]
    gross = quotes[quotes["taxes"]].merge(train[SERIES_KEYS].drop_duplicates())
    assert get_sorted_keys(imputed) == sorted(
        set(get_sorted_keys(gross)) - set(get_sorted_keys(train))
    )
    assert (np.isfinite(imputed["estimate"]) & (imputed["estimate"] > 0)).all()

    def sort_by_date(pdf):
        return pdf.astype({"date": "datetime64[s]"}).sort_values("date")

    held_out = sort_by_date(imputed[imputed["held_out"]])
    evaluation = pd.merge_asof(
        held_out, sort_by_date(train), on="date", by=SERIES_KEYS, direction="nearest"
    )
    model_error = log_error(evaluation["estimate"], evaluation["actual_net"]).median()
    baseline_error = log_error(evaluation["price"], evaluation["actual_net"]).median()
    assert model_error < baseline_error / 10
    score = Dataset(spark, target)[f"{ESTIMATES}_score"].first()
    assert tuple(score) == pytest.approx(
        (len(evaluation), model_error, baseline_error), rel=0.02
    )

    net_rows = read_rows(rough_dir, WO_TAXES)
    perturbed_rows = [
        {**row, "diesel": "1"} if row["date"] and row["date"].day <= 3 else row
        for row in net_rows
    ]
    source_dir = sources(
        **{WITH_TAXES: read_rows(rough_dir, WITH_TAXES), WO_TAXES: perturbed_rows}
    )
    reimputed = (
        impute_missing_net_prices(spark, source_dir).orderBy(*ROW_KEYS).toPandas()
    )
    assert reimputed["estimate"].to_list() == imputed["estimate"].to_list()


@pytest.mark.parametrize(
    ("tables", "max_group_rows"),
    [("rough_dir", 0), ("rough_dir", 1000), ("awkward_dir", 1000)],
)
def test_peer_search_has_high_recall_and_exact_distances(
    request, spark, setting, tables, max_group_rows
):
    setting("spark.forecourt.maxGroupRows", max_group_rows)
    source_dir = request.getfixturevalue(tables)
    expected = run_reference_query(source_dir, "true_price_peers").to_pandas()
    actual = similar_price_countries(spark, source_dir).toPandas()
    matched = expected.merge(actual, on=["country_code", "peer_code"])
    assert len(actual) == len(expected) and len(matched) >= 0.99 * len(expected)
    np.testing.assert_allclose(
        matched["distance_x"], matched["distance_y"], rtol=1e-8, atol=1e-7
    )
    ranks = (
        actual.sort_values(["distance", "peer_code"]).groupby("country_code").cumcount()
        + 1
    )
    assert (actual["peer_rank"] == ranks.sort_index()).all()
