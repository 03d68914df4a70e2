SELECT * FROM load_workbook_prices JOIN accepted_editions USING (workbook_id) WHERE is_newest
