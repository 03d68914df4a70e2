SELECT date, product_name, taxes, count(*) AS countries, min(price) AS min_price,
       list(price ORDER BY price)[(count(*) + 9) // 10] AS p10, @lower_median{price} AS median,
       list(price ORDER BY price)[(9 * count(*) + 9) // 10] AS p90, max(price) AS max_price,
       first(country_code ORDER BY price, country_code) AS cheapest_country,
       first(country_code ORDER BY price DESC, country_code) AS dearest_country,
       avg(price) AS mean_price, p90 / p10 AS spread_ratio
FROM listed_quotes
GROUP BY date, product_name, taxes
