WITH listed AS (SELECT * FROM recent_quotes SEMI JOIN country_codes USING (country_code)),
market AS (SELECT taxes, product, date, @lower_median{price} AS typical FROM listed GROUP BY ALL),
levels AS (
    SELECT country_code, product || '/' || taxes AS axis, @lower_median{price / typical} AS level
    FROM listed JOIN market USING (taxes, product, date)
    GROUP BY ALL
)
SELECT country_code, list_transform(axes, lambda axis: coalesce(own[axis], 1)) AS profile
FROM (SELECT country_code, map(list(axis), list(level)) AS own,
             (SELECT list(DISTINCT axis ORDER BY axis) FROM levels) AS axes
      FROM levels
      GROUP BY country_code)
