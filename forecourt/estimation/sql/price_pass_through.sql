WITH moves AS (
    SELECT country_code, product, date, ln(price / earlier) AS move
    FROM recent_quotes
    JOIN (SELECT taxes, country_code, product, date + 7 AS date, price AS earlier FROM recent_quotes)
        USING (taxes, country_code, product, date)
    WHERE NOT taxes AND price BETWEEN 0.8 * earlier AND 1.25 * earlier
),
market AS (SELECT product, date, @lower_median{move} AS x FROM moves GROUP BY ALL),
sums AS (
    SELECT country_code, product, count(*) AS observations, sum(x * x) AS xx, sum(x * z) AS xz,
           sum(z * z) AS zz, sum(x * move) AS xm, sum(z * move) AS zm
    FROM moves
    JOIN market USING (product, date)
    JOIN (SELECT product, date + 7 AS date, x AS z FROM market) USING (product, date)
    GROUP BY ALL
)
SELECT country_code, product, observations,
       if(xx * zz - xz * xz < 1e-12, NULL, (xm * zz - zm * xz) / (xx * zz - xz * xz)) AS same_week,
       if(xx * zz - xz * xz < 1e-12, NULL, (zm * xx - xm * xz) / (xx * zz - xz * xz)) AS next_week
FROM sums
WHERE observations >= 20
