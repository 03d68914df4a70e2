SELECT country_code, product_name, year(date)::INTEGER AS year, country_name, count(*) AS dates,
       sum(net.price) AS net_sum, sum(gross.price) AS gross_sum,
       (sum(gross.price) - sum(net.price)) / sum(gross.price) AS tax_share
FROM listed_quotes AS gross JOIN listed_quotes AS net USING (country_code, country_name, product_name, date)
WHERE gross.taxes AND NOT net.taxes
GROUP BY ALL
