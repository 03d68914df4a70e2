WITH merged AS (
    SELECT country_code, country_name, currency_code, euro_year
    FROM (SELECT * FROM country_codes UNION ALL BY NAME SELECT * FROM load_country_lookup)
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
)
SELECT merged.*,
       CASE WHEN listed.country_code IS NULL THEN 'inserted'
            WHEN listed.country_name = merged.country_name AND listed.currency_code = merged.currency_code
                 AND listed.euro_year IS NOT DISTINCT FROM merged.euro_year THEN 'unchanged'
            ELSE 'updated' END AS change
FROM merged LEFT JOIN country_codes AS listed ON listed.country_code = merged.country_code
