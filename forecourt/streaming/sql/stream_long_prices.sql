WITH submitted AS (
    SELECT date, country_code, taxes, product, @number{exchange_rate} AS rate, @number{text} AS price
    FROM (UNPIVOT price_updates ON @product_columns{} INTO NAME product VALUE text)
    WHERE date IS NOT NULL AND NOT withdrawn
)
SELECT DISTINCT date, listed.country_name, listed.country_code, product_name, price_units,
       if(rate = 1, 'EUR', listed.currency_code) AS currency_code, rate AS euro_exch_rate, price, taxes
FROM submitted
JOIN products USING (product)
LEFT JOIN country_codes AS listed ON listed.country_code = submitted.country_code
WHERE price IS NOT NULL
