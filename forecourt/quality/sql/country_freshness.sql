SELECT *, CASE WHEN dates = 0 THEN 'never' WHEN days_behind < 7 THEN 'current' ELSE 'behind' END AS status
FROM (
    SELECT country_code, country_name, count(DISTINCT date) AS dates, min(date) AS first_date,
           max(date) AS last_date, ((SELECT max(date) FROM raw_rows) - max(date))::INTEGER AS days_behind
    FROM country_codes LEFT JOIN raw_rows USING (country_code)
    GROUP BY country_code, country_name
)
