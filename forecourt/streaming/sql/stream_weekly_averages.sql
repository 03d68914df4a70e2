SELECT date, taxes, product, count(*) AS countries, sum(price) AS price_sum, avg(price) AS mean_price
FROM (UNPIVOT stream_latest_updates ON @product_columns{} INTO NAME product VALUE price)
WHERE price > 0
GROUP BY ALL
