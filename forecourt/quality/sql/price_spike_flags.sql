SELECT country_code, product, own.date, own.price, @lower_median{near.price} AS local_median,
       count(*) AS neighbours, if(own.price > local_median, 'high', 'low') AS direction
FROM recent_quotes AS own JOIN recent_quotes AS near USING (taxes, country_code, product)
WHERE taxes AND abs(own.date - near.date) <= 28
GROUP BY country_code, product, own.date, own.price
HAVING neighbours >= 3 AND (2 * own.price > 3 * local_median OR 3 * own.price < 2 * local_median)
