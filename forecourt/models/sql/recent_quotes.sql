-- The highest positive price per recent table, country, product and date.
SELECT taxes, country_code, product, date, max(price) AS price
FROM (UNPIVOT stage_recent_prices ON @product_columns{} INTO NAME product VALUE price)
WHERE date IS NOT NULL AND price > 0
GROUP BY ALL
