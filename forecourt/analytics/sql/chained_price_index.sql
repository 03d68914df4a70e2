WITH weekly AS (
    SELECT product_name, taxes, country_code, @monday{date} AS week, max(price) AS price
    FROM listed_quotes
    GROUP BY ALL
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY product_name, taxes ORDER BY week) AS step FROM weekly
),
links AS (
    SELECT product_name, taxes, week, count(earlier) AS matched, coalesce(geomean(price / earlier), 1) AS link
    FROM numbered
    LEFT JOIN (SELECT product_name, taxes, country_code, step + 1 AS step, price AS earlier FROM numbered)
        USING (product_name, taxes, country_code, step)
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY product_name, taxes ORDER BY week) AS price_index FROM links
