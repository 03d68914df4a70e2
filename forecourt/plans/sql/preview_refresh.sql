WITH both_builds AS (
    SELECT *, false AS refreshed FROM long_prices UNION ALL SELECT *, true FROM weekly_refresh
),
compared AS (
    SELECT date, country_code, country_name, product_name, taxes,
           max(price) FILTER (NOT refreshed) AS old_price, max(price) FILTER (refreshed) AS new_price
    FROM both_builds
    WHERE country_code IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, country_name, count(*) - count(old_price) AS added,
       count(*) FILTER (old_price <> new_price) AS revised, count(*) - count(new_price) AS removed,
       min(date) AS first_date, max(date) AS last_date
FROM compared
WHERE old_price IS DISTINCT FROM new_price
GROUP BY ALL
