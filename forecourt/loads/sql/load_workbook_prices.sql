SELECT * EXCLUDE (date_text), @date_in{date_text} AS date
FROM named_rows
WHERE workbook_id IN (SELECT workbook_id FROM workbook_load_verdicts WHERE verdict = 'accepted')
