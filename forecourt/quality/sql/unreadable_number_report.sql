WITH cells AS (
    SELECT source_table, column_name, text, @number{text} AS value,
           count(*) OVER (PARTITION BY source_table, column_name, text) AS frequency
    FROM raw_rows UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (exchange_rate, COLUMNS('_(taxes|vat|excise)$'), @product_columns{}))
    WHERE column_name = 'exchange_rate'
       OR (source_table = 'raw_prices_1994') = regexp_matches(column_name, '_(taxes|vat|excise)$')
)
SELECT source_table, column_name, count(*) - count(text) AS null_cells, count(value) AS number_cells,
       count(text) - count(value) AS unreadable_cells, count(*) FILTER (value = 0) AS zero_cells,
       count(*) FILTER (value < 0) AS negative_cells, min(value) AS min_number, max(value) AS max_number,
       first(text ORDER BY frequency DESC, text)
           FILTER (text IS NOT NULL AND value IS NULL) AS top_unreadable,
       coalesce(max(frequency) FILTER (text IS NOT NULL AND value IS NULL), 0) AS top_count
FROM cells
GROUP BY ALL
