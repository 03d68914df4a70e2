WITH dated AS (SELECT * FROM block_sheet_marks WHERE day IS NOT NULL),
starts AS (
    SELECT *, max(row_idx) OVER (PARTITION BY workbook_id, sheet) AS last_dated
    FROM dated
    QUALIFY day = first(day) OVER (PARTITION BY workbook_id, sheet ORDER BY row_idx)
),
blocks AS (
    SELECT workbook_id, sheet, row_number() OVER down AS block_no, row_idx AS start_row,
           coalesce(lead(row_idx) OVER down - if(taxes, 6, 7), last_dated + 1) AS end_row
    FROM starts
    WINDOW down AS (PARTITION BY workbook_id, sheet ORDER BY row_idx)
),
labels AS (
    SELECT workbook_id, sheet, label, row_idx AS label_row,
           row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY row_idx) AS block_no
    FROM block_sheet_marks
    WHERE label IS NOT NULL
)
SELECT workbook_id, sheet, block_no::INTEGER AS block_no, label, label_row,
       start_row - 2 AS header_row, start_row, end_row,
       (SELECT count(*) FROM dated
        WHERE dated.workbook_id = blocks.workbook_id AND dated.sheet = blocks.sheet
          AND row_idx BETWEEN start_row AND end_row) AS dated_rows
FROM blocks LEFT JOIN labels USING (workbook_id, sheet, block_no)
