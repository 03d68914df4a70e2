WITH blocks AS (
    SELECT *, lag(start_row, 1, 0) OVER (PARTITION BY workbook_id, sheet ORDER BY block_no) AS last_start
    FROM sheet_block_index
),
compared AS (
    SELECT workbook_id, sheet, block_no, label AS assigned_label,
           (SELECT arg_max(marks.label, row_idx) FROM block_sheet_marks AS marks
            WHERE marks.workbook_id = blocks.workbook_id AND marks.sheet = blocks.sheet
              AND row_idx > last_start AND row_idx < start_row) AS nearest_label,
           start_row, dated_rows
    FROM blocks
)
SELECT * FROM compared WHERE (assigned_label = nearest_label) IS NOT TRUE
