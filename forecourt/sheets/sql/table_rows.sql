-- Every stored row of a table on a price sheet, with the table's header and units rows.
WITH tables AS (
    SELECT workbook_id, sheet, label AS country_code, header_row, start_row, end_row
    FROM sheet_block_index
    WHERE label IS NOT NULL
    UNION ALL
    SELECT workbook_id, 'Prices wo taxes, UK', range_code, 7, 9, 798 FROM workbooks
    UNION ALL
    SELECT workbook_id, 'Prices with taxes, UK', range_code, 5, 7, 796 FROM workbooks
),
stored AS (SELECT * FROM sheet_rows WHERE row_idx > 0)
SELECT tables.workbook_id, tables.sheet, body.row_idx, tables.sheet LIKE '%with taxes%' AS taxes,
       country_code, body.cells, headers.cells AS headers, units.cells AS units
FROM tables
JOIN stored AS body ON body.workbook_id = tables.workbook_id AND body.sheet = tables.sheet
                   AND body.row_idx BETWEEN start_row AND end_row
LEFT JOIN stored AS headers ON headers.workbook_id = tables.workbook_id AND headers.sheet = tables.sheet
                           AND headers.row_idx = header_row
LEFT JOIN stored AS units ON units.workbook_id = tables.workbook_id AND units.sheet = tables.sheet
                         AND units.row_idx = header_row + 1
