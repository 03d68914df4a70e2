SELECT country_code, product, date, price, lag(date) OVER series AS previous_date,
       price - lag(price) OVER series AS change, price / lag(price) OVER series AS ratio,
       year_ago_price, price / year_ago_price AS year_ratio
FROM recent_quotes
LEFT JOIN (SELECT taxes, country_code, product, date + 364 AS date, price AS year_ago_price
           FROM recent_quotes)
    USING (taxes, country_code, product, date)
WHERE taxes
WINDOW series AS (PARTITION BY country_code, product ORDER BY date)
