WITH sheets AS (
    SELECT DISTINCT workbook_id, sheet FROM sheet_rows
    WHERE sheet IN ('Prices with taxes, per CTR', 'Prices wo taxes, per CTR')
),
marks AS (
    SELECT *, arg_min(day, row_idx) OVER (PARTITION BY workbook_id, sheet) AS first_day
    FROM block_sheet_marks
)
SELECT workbook_id, sheet, count(label) AS labels, count(*) FILTER (cells[2] = 'Date') AS header_rows,
       count(*) FILTER (day = first_day) AS blocks, min(first_day) AS first_date, max(day) AS newest_date,
       blocks > 0 AND labels = blocks AND header_rows = blocks AND first_date = newest_date AS sound
FROM sheets LEFT JOIN marks USING (workbook_id, sheet)
GROUP BY workbook_id, sheet
