-- The highest positive long-table price per listed country, date, product and tax side.
SELECT date, country_code, country_name, product_name, price_units, taxes, max(price) AS price
FROM long_prices
WHERE country_code IS NOT NULL AND price > 0
GROUP BY ALL
