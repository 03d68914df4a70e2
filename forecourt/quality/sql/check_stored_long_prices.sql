WITH cells AS (
    SELECT state, column_name, text
    FROM (
        SELECT 'backfilled' AS state, COLUMNS(*)::VARCHAR FROM backfill_long_prices
        UNION ALL
        SELECT 'updated' AS state, COLUMNS(*)::VARCHAR FROM incremental_long_prices
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (state))))
),
tested AS (
    SELECT state, column_name, 'not_null' AS rule, text IS NULL AS fails FROM cells
    UNION ALL
    SELECT state, column_name, 'non_negative', text LIKE '-%'
    FROM cells
    WHERE column_name IN ('euro_exch_rate', 'price')
)
SELECT state, column_name, rule, count(*) AS tested_rows, count(*) FILTER (fails) AS failing_rows,
       failing_rows = 0 AS passed
FROM tested
GROUP BY state, column_name, rule
