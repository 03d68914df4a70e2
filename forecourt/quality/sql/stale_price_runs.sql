WITH placed AS (
    SELECT *, lead(price) OVER series AS price_after,
           row_number() OVER series
           - row_number() OVER (PARTITION BY country_code, product, price ORDER BY date) AS run
    FROM recent_quotes
    WHERE NOT taxes
    WINDOW series AS (PARTITION BY country_code, product ORDER BY date)
)
SELECT country_code, product, min(date) AS first_date, max(date) AS last_date, count(*) AS reports, price,
       last(price_after ORDER BY date) AS next_price
FROM placed
GROUP BY country_code, product, price, run
HAVING count(*) >= 4
