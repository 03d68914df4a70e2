WITH editions AS (
    SELECT publisher_id, count(*) AS editions, count(*) FILTER (verdict <> 'accepted') AS rejected
    FROM workbooks JOIN workbook_load_verdicts USING (workbook_id)
    GROUP BY publisher_id
)
SELECT publisher_id, editions.editions, rejected, workbook_id AS current_id,
       count(*) FILTER (taxes) AS with_rows, count(*) FILTER (NOT taxes) AS wo_rows, max(date) AS newest_date
FROM editions
LEFT JOIN (SELECT * FROM accepted_editions WHERE is_newest) USING (publisher_id)
LEFT JOIN load_workbook_prices USING (workbook_id)
GROUP BY ALL
