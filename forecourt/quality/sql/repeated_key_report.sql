WITH contents AS (
    SELECT 'raw_prices_1994' AS source_table, * EXCLUDE (bulletin_number) FROM stage_archive_prices
    UNION ALL BY NAME
    SELECT 'raw_prices_2005_' || if(taxes, 'with', 'wo') || '_taxes' AS source_table, *
    FROM stage_recent_prices
)
SELECT source_table, date, country_code, sum(copies)::BIGINT AS row_count, count(*) AS variants,
       count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM contents GROUP BY ALL)
WHERE date IS NOT NULL AND country_code IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
