-- The rows of the stacked sheets with the day or the label that each holds.
SELECT workbook_id, sheet, row_idx, cells, sheet = 'Prices with taxes, per CTR' AS taxes,
       @date_in{cells[2]} AS day,
       CASE WHEN NOT taxes THEN @cell{cells[1]}
            WHEN regexp_matches(cells[2], '^[A-Z][A-Z]') THEN @cell{cells[2]} END AS label
FROM sheet_rows
WHERE sheet IN ('Prices with taxes, per CTR', 'Prices wo taxes, per CTR') AND row_idx > 0
