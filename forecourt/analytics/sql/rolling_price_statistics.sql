SELECT country_code, product, date, price, count(*) OVER quarter AS prices,
       avg(price) OVER quarter AS mean_price, min(price) OVER quarter AS min_price,
       max(price) OVER quarter AS max_price,
       if(prices > 1 AND max_price - min_price < 0.001, 0, stddev_samp(price) OVER quarter) AS std_dev
FROM recent_quotes
WHERE NOT taxes
WINDOW quarter AS (PARTITION BY country_code, product ORDER BY date RANGE INTERVAL 90 DAYS PRECEDING)
