SELECT workbook_id, publisher_id, lag(workbook_id) OVER fetched AS previous_id,
       lead(workbook_id) OVER fetched IS NULL AS is_newest
FROM workbooks JOIN workbook_load_verdicts USING (workbook_id)
WHERE verdict = 'accepted'
WINDOW fetched AS (PARTITION BY publisher_id ORDER BY fetched_at, workbook_id)
