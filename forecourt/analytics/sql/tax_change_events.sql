WITH levels AS (
    SELECT country_code, product, date, max(value) AS new_value,
           CASE WHEN name = 'vat' THEN 'vat'
                WHEN NOT price_in_euros THEN 'excise_national'
                WHEN exchange_rate = 1 THEN 'excise_euro' END AS tax
    FROM (UNPIVOT archive_measures ON vat, excise)
    WHERE date IS NOT NULL AND country_code IS NOT NULL AND value >= 0 AND tax IS NOT NULL
    GROUP BY ALL
)
SELECT country_code, product, tax, date, lag(date) OVER series AS previous_date,
       lag(new_value) OVER series AS old_value, new_value
FROM levels
WINDOW series AS (PARTITION BY country_code, product, tax ORDER BY date)
QUALIFY old_value <> new_value
