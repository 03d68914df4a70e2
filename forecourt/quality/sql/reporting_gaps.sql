WITH reported AS (
    SELECT DISTINCT country_code, @monday{date} AS week
    FROM (UNPIVOT stage_recent_prices ON @product_columns{})
    WHERE taxes AND date IS NOT NULL
),
steps AS (
    SELECT country_code, week AS left_off,
           lead(week) OVER (PARTITION BY country_code ORDER BY week) AS resumed
    FROM reported
)
SELECT country_code, min(week) AS first_missed, max(week) AS last_missed, count(*) AS weeks_missed
FROM steps JOIN (SELECT DISTINCT week FROM reported) ON week > left_off AND week < resumed
GROUP BY country_code, left_off
