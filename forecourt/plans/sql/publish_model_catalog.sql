WITH models (model, date, country_code) AS (
    SELECT 'build_long_prices', date, country_code FROM long_prices
    UNION ALL SELECT 'stage_archive_prices', date, country_code FROM stage_archive_prices
    UNION ALL SELECT 'archive_prices_in_euros', date, country_code FROM archive_prices_in_euros
    UNION ALL
    SELECT 'stage_recent_prices_' || if(taxes, 'with', 'wo') || '_taxes', date, country_code
    FROM upsert_price_updates
    UNION ALL
    SELECT 'recent_prices_wide', date, country_code
    FROM upsert_price_updates gross JOIN upsert_price_updates net USING (date, country_code)
    WHERE gross.taxes AND NOT net.taxes
)
SELECT model, if(model = 'build_long_prices', 'table', 'view') AS kind, count(*) AS row_count,
       count(DISTINCT country_code) AS countries, min(date) AS first_date, max(date) AS last_date
FROM models
GROUP BY model
