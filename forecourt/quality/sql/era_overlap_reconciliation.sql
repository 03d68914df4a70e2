WITH old AS (
    SELECT date, country_code, regexp_replace(measure, '_(with|wo)_taxes', '') AS product,
           ends_with(measure, '_with_taxes') AS taxes, max(price) AS old_price
    FROM (UNPIVOT converted_archive ON COLUMNS('_taxes$') INTO NAME measure VALUE price)
    GROUP BY ALL
),
recent AS (
    SELECT date, country_code, product, taxes, max(price) AS recent_price
    FROM (UNPIVOT stage_recent_prices ON @product_columns{} INTO NAME product VALUE price)
    GROUP BY ALL
)
SELECT *, recent_price - old_price AS difference, abs(recent_price - old_price) <= 0.01 AS agrees,
       year(date) >= 2005 AS hidden_by_cutoff
FROM old JOIN recent USING (date, country_code, product, taxes)
