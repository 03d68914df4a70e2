WITH months AS (
    SELECT country_code, product_name, taxes, year(date) AS year, month(date)::INTEGER AS month,
           @lower_median{price} AS typical
    FROM listed_quotes
    GROUP BY ALL
),
ratios AS (
    SELECT *, typical / avg(typical) OVER whole_year AS ratio
    FROM months
    WINDOW whole_year AS (PARTITION BY country_code, product_name, taxes, year)
    QUALIFY count(*) OVER whole_year = 12
)
SELECT product_name, taxes, month, count(*) AS country_years, avg(ratio) AS seasonal_factor
FROM ratios
GROUP BY ALL
