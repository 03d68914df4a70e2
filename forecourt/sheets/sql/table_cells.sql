SELECT cells.*, column_name, priority
FROM (
    SELECT workbook_id, sheet, row_idx, (place - 1)::INTEGER AS position, country_code,
           @cell{headers[place]} AS header, @cell{units[place]} AS unit, @cell{cells[place]} AS value
    FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM table_rows)
) AS cells
LEFT JOIN header_aliases USING (header)
WHERE header IS NOT NULL AND value IS NOT NULL
