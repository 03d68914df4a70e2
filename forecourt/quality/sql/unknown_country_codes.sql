SELECT source_table, used.country_code, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date, listed.country_code AS suggested_code, country_name AS suggested_name
FROM raw_rows AS used
LEFT JOIN country_codes AS listed ON listed.country_code
    = translate(trim(used.country_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE used.country_code IS NOT NULL AND used.country_code NOT IN (SELECT country_code FROM country_codes)
GROUP BY ALL
