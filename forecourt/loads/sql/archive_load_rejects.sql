WITH sized AS (SELECT *, count(*) OVER (PARTITION BY file_id) AS file_rows FROM archive_rows)
SELECT file_id, row_no, 'bulnum' AS column_name,
       if(@present{bulnum} IS NULL, 'missing', 'not_integer') AS reason, bulnum AS cell_text, file_rows
FROM sized
WHERE bulnum IS NULL OR NOT regexp_full_match(bulnum, ' *[+-]?\d{1,18} *')
UNION ALL
SELECT file_id, row_no, 'price_date', 'not_date', price_date, file_rows
FROM sized
WHERE @present{price_date} IS NOT NULL AND @date_in{price_date} IS NULL
