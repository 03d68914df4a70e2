WITH loaded AS (
    SELECT 'raw_prices_1994' AS table_name, row_no, date, country_code FROM load_archive_extract
    UNION ALL
    SELECT 'raw_prices_2005_' || if(taxes, 'with', 'wo') || '_taxes', row_idx, date, country_code
    FROM load_workbook_prices
),
files AS (
    SELECT 'raw_prices_1994' AS table_name,
           (SELECT count(DISTINCT file_id) FROM load_archive_extract) AS files_loaded,
           (SELECT count(DISTINCT file_id) FROM archive_load_rejects) AS files_rejected
    UNION ALL
    SELECT unnest(['raw_prices_2005_with_taxes', 'raw_prices_2005_wo_taxes']),
           count(*) FILTER (verdict = 'accepted'), count(*) FILTER (verdict <> 'accepted')
    FROM workbook_load_verdicts
)
SELECT table_name, count(row_no) AS row_count, count(row_no) - count(date) AS undated_rows,
       count(DISTINCT country_code) AS countries, min(date) AS first_date, max(date) AS last_date,
       files_loaded, files_rejected
FROM files LEFT JOIN loaded USING (table_name)
GROUP BY ALL
