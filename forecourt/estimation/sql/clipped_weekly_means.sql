WITH RECURSIVE clipping AS (
    SELECT date, product, count(*) AS offered, avg(price) AS raw_mean, 0 AS rounds,
           list(price::DOUBLE) AS prices
    FROM recent_quotes
    WHERE taxes
    GROUP BY date, product
    UNION ALL
    SELECT date, product, offered, raw_mean, rounds + 1,
           list_filter(prices, lambda price: abs(price - mean) <= 2.5 * deviation + 1e-10) AS inside
    FROM (SELECT *, list_avg(prices) AS mean, list_stddev_pop(prices) AS deviation FROM clipping)
    WHERE len(inside) < len(prices)
)
SELECT date, product, len(prices) AS kept, offered - len(prices) AS removed, rounds, raw_mean,
       list_avg(prices) AS clipped_mean
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY date, product)
