SELECT workbook_id, sheet, row_idx, position, country_code, header, column_name, unit, value
FROM table_cells
WHERE sheet LIKE '%per CTR'
