WITH eras AS (SELECT * FROM archive_prices_in_euros UNION ALL BY NAME SELECT * FROM recent_prices_wide),
melted AS (UNPIVOT eras ON COLUMNS('_taxes$') INTO NAME measure VALUE price)
SELECT DISTINCT date, listed.country_name, listed.country_code, product_name, price_units,
       if(exchange_rate = 1, 'EUR', listed.currency_code) AS currency_code,
       exchange_rate AS euro_exch_rate, price, ends_with(measure, '_with_taxes') AS taxes
FROM melted
JOIN products ON product = regexp_replace(measure, '_(with|wo)_taxes', '')
LEFT JOIN country_codes AS listed ON listed.country_code = melted.country_code
