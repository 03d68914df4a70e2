WITH chosen AS (
    SELECT workbook_id, sheet, row_idx, column_name, first(value ORDER BY priority, position) AS value
    FROM table_cells
    GROUP BY ALL
),
named AS (
    PIVOT chosen
    ON column_name IN ('date' AS date_text, 'exchange_rate', 'euro_super', 'diesel', 'heating_gasoil',
                       'fueloil_sulfur_lt_1', 'fueloil_sulfur_ht_1', 'lpg')
    USING any_value(value)
)
SELECT * EXCLUDE (cells, headers, units)
FROM table_rows LEFT JOIN named USING (workbook_id, sheet, row_idx)
