WITH prices AS (
    SELECT workbook_id, taxes, country_code, date, product, max(@number{text}) AS price
    FROM (UNPIVOT load_workbook_prices ON @product_columns{} INTO NAME product VALUE text)
    WHERE date IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT edition.workbook_id, taxes, country_code, date, product, price AS old_price
    FROM prices JOIN accepted_editions AS edition ON edition.previous_id = prices.workbook_id
)
SELECT workbook_id, taxes, country_code, date, product, publisher_id, previous_id,
       CASE WHEN old_price IS NULL THEN 'added' WHEN price IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       old_price, price AS new_price
FROM prices
FULL JOIN earlier USING (workbook_id, taxes, country_code, date, product)
JOIN accepted_editions USING (workbook_id)
WHERE previous_id IS NOT NULL AND old_price IS DISTINCT FROM price
