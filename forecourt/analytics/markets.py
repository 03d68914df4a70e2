"""Cross-country comparisons. A market is one product and tax side on one date.

Market size grows with the number of countries, so ranks and quantiles use the skew-aware
operators, which split groups that are too large for one task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import ratio
from forecourt.models.country_prices import (
    PRODUCT_AND_SIDE,
    SERIES_KEY,
    add_measure_labels,
    unpivot_measures,
    keep_positive_prices,
)
from forecourt.models.graph import PriceModels
from forecourt.models.series import (
    partition_by_country,
    partition_by_date,
    truncate_to_week,
)
from forecourt.operators.ranks import (
    MEDIAN,
    quantile,
    with_group_rank,
    build_frequency_table,
)
from forecourt.products import PRICE_COLUMNS
from forecourt.sources.scratch import materialize

MARKET_KEY = ["date", "measure"]


def _unpivot_positive_prices(country_prices: DataFrame) -> DataFrame:
    return country_prices.select(
        "date", "country_code", unpivot_measures(price="{}")
    ).filter("price > 0")


def rank_countries(country_prices: DataFrame, *, hot: bool) -> DataFrame:
    """Compute each price's market rank, its ratio to the market mean and its rank a week earlier."""
    # Materialize when skewed: that path scans the input three times (means, ranks and rows).
    prices = _unpivot_positive_prices(
        materialize(country_prices) if hot else partition_by_date(country_prices)
    )
    mean = F.avg(F.col("price").cast("double"))
    ranked = with_group_rank(
        prices, MARKET_KEY, "price", hot=hot, countries=F.count("*"), mean=mean
    )
    previous_week_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7, -7)
    )
    return add_measure_labels(
        ranked.withColumn("previous_rank", F.max("rank").over(previous_week_window))
    ).selectExpr(
        "date",
        *PRODUCT_AND_SIDE,
        "country_code",
        "price",
        "rank AS price_rank",
        "countries",
        "double(price) / mean AS ratio_to_mean",
        "previous_rank",
    )


def compute_dispersion(country_prices: DataFrame, *, hot: bool) -> DataFrame:
    """Compute each market's exact p10, median, p90, min and max, and its cheapest and most expensive country."""
    prices = _unpivot_positive_prices(
        country_prices if hot else partition_by_date(country_prices)
    )
    frequencies = build_frequency_table(
        prices, MARKET_KEY, "price", F.min("country_code").alias("country"), hot=hot
    )
    aggregations = {
        "countries": F.sum("copies"),
        "min_price": F.min("price"),
        "p10": quantile("price", Fraction(1, 10)),
        "median": quantile("price", MEDIAN),
        "p90": quantile("price", Fraction(9, 10)),
        "max_price": quantile("price", Fraction(1)),
        "cheapest_country": F.expr("min(country) FILTER (WHERE below = 0)"),
        "dearest_country": F.expr("min(country) FILTER (WHERE below + copies = peers)"),
        "mean_price": F.expr("sum(double(price) * copies) / sum(copies)"),
    }
    market_stats = frequencies.groupBy(*MARKET_KEY).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    spread_ratio = ratio("p90", "p10").alias("spread_ratio")
    return add_measure_labels(market_stats).select(
        "date", *PRODUCT_AND_SIDE, *aggregations, spread_ratio
    )


def compute_chained_index(country_prices: DataFrame) -> DataFrame:
    """Compute a chain-linked index using the countries priced in both a week and the previous one.

    Log returns are aggregated by their start week. Only the latest start week can be the
    market's previous week, so no calendar join is needed.
    """
    lag_sql = (
        "lag({}) IGNORE NULLS OVER (PARTITION BY country_code ORDER BY date)".format
    )
    weekly_returns = (
        partition_by_country(
            truncate_to_week(keep_positive_prices(country_prices, "double"))
        )
        .groupBy("country_code", "date")
        .agg(*[F.expr(f"ln(max({name})) AS {name}") for name in PRICE_COLUMNS])
        .selectExpr(
            "*",
            *[f"{lag_sql(name)} AS {name}_before" for name in PRICE_COLUMNS],
            *[
                f"{lag_sql(f'nvl2({name}, date, NULL)')} AS {name}_since"
                for name in PRICE_COLUMNS
            ],
        )
        .select(
            "date", unpivot_measures(log="{}", before="{}_before", since="{}_since")
        )
        .filter("log IS NOT NULL")
        .groupBy("measure", F.col("date").alias("week"), "since")
        .agg(F.expr("count(before) AS countries"), F.expr("avg(log - before) AS move"))
        .groupBy("measure", "week")
        .agg(F.expr("max(struct(since, countries, move)) AS step"))
    )
    # From here on there is one row per measure and calendar week.
    measure_window = Window.partitionBy("measure").orderBy("week")
    linked_step = F.when(
        F.col("step.since") == F.lag("week").over(measure_window), F.col("step")
    )
    log_return = F.zeroifnull("step.move")
    return add_measure_labels(weekly_returns.withColumn("step", linked_step)).select(
        *PRODUCT_AND_SIDE,
        "week",
        F.zeroifnull("step.countries").alias("matched"),
        F.exp(log_return).alias("link"),
        (100 * F.exp(F.sum(log_return).over(measure_window))).alias("price_index"),
    )


def weekly_country_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank countries by ascending price for every date, product and tax side."""
    models = PriceModels.of(spark, source_dir)
    return rank_countries(models.country_prices, hot=models.has_hot_key("date"))


def weekly_price_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure cross-country price dispersion on each date using exact quantiles."""
    models = PriceModels.of(spark, source_dir)
    return compute_dispersion(models.country_prices, hot=models.has_hot_key("date"))


def chained_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a weekly all-country price index that is robust to changes in country coverage."""
    return compute_chained_index(PriceModels.of(spark, source_dir).country_prices)
