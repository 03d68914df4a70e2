WITH ranked AS (
    SELECT date, product_name, taxes, country_code, price, rank() OVER (market ORDER BY price) AS price_rank,
           count(*) OVER market AS countries, price / avg(price) OVER market AS ratio_to_mean
    FROM listed_quotes
    WINDOW market AS (PARTITION BY date, product_name, taxes)
)
SELECT *
FROM ranked
LEFT JOIN (SELECT date + 7 AS date, product_name, taxes, country_code, price_rank AS previous_rank
           FROM ranked)
    USING (date, product_name, taxes, country_code)
