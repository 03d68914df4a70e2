SELECT period, date_trunc(period, date)::DATE AS period_start, product_name, taxes, country_code,
       count(*) AS prices, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM listed_quotes)
GROUP BY period, period_start, product_name, taxes, ROLLUP (country_code)
