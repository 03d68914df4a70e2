SELECT country_code, product_name, taxes, country_name, price_units, date, price,
       lag(date) OVER series AS previous_date, lag(price) OVER series AS previous_price,
       price - previous_price AS change,
       min(price) OVER (series RANGE INTERVAL 363 DAYS PRECEDING) AS low_52_weeks,
       max(price) OVER (series RANGE INTERVAL 363 DAYS PRECEDING) AS high_52_weeks
FROM listed_quotes
WINDOW series AS (PARTITION BY country_code, product_name, taxes ORDER BY date)
QUALIFY lead(date) OVER series IS NULL
