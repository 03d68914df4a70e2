WITH taken AS (SELECT *, date_text IS NOT NULL AND @date_in{date_text} IS NULL AS bad FROM named_rows),
stored AS (
    SELECT workbook_id,
           count(DISTINCT sheet)
               FILTER (sheet SIMILAR TO 'Prices (with|wo) taxes, (per CTR|UK)') AS price_sheets
    FROM sheet_rows
    GROUP BY workbook_id
),
started AS (SELECT workbook_id, count(DISTINCT sheet) AS block_sheets FROM sheet_block_index GROUP BY ALL)
SELECT workbook_id,
       CASE WHEN price_sheets IS NULL THEN 'no_rows'
            WHEN price_sheets < 4 THEN 'missing_sheet'
            WHEN block_sheets IS DISTINCT FROM 2 THEN 'no_blocks'
            WHEN bool_or(bad) THEN 'bad_date'
            ELSE 'accepted' END AS verdict,
       count(row_idx) AS taken_rows, count(*) FILTER (bad) AS bad_rows,
       first(sheet ORDER BY sheet, row_idx) FILTER (bad) AS first_bad_sheet,
       first(row_idx ORDER BY sheet, row_idx) FILTER (bad) AS first_bad_row,
       first(date_text ORDER BY sheet, row_idx) FILTER (bad) AS first_bad_text
FROM workbooks
LEFT JOIN stored USING (workbook_id)
LEFT JOIN started USING (workbook_id)
LEFT JOIN taken USING (workbook_id)
GROUP BY workbook_id, price_sheets, block_sheets
