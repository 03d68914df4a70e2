SELECT country_code, product, year(date)::INTEGER AS year, count(*) AS dates,
       regr_slope(gross.price, net.price) AS slope, regr_intercept(gross.price, net.price) AS intercept,
       if(slope >= 0.5, 100 * (slope - 1), NULL) AS vat_percent,
       if(slope >= 0.5, intercept / slope, NULL) AS excise
FROM recent_quotes AS gross JOIN recent_quotes AS net USING (country_code, product, date)
WHERE gross.taxes AND NOT net.taxes AND gross.price > net.price AND gross.price < 5 * net.price
GROUP BY country_code, product, year
HAVING count(*) >= 8 AND max(net.price) - min(net.price) >= 1
