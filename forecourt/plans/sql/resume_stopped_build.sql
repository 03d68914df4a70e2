SELECT year(date)::INTEGER AS year, product_name, taxes, count(*) AS row_count,
       count(DISTINCT country_code) AS countries, sum(price) AS price_sum,
       min(date) AS first_date, max(date) AS last_date
FROM long_prices
GROUP BY ALL
