WITH weekly AS (
    SELECT country_code, product, @monday{date} AS seen, max(price) AS price
    FROM recent_quotes
    WHERE taxes
    GROUP BY ALL
),
spans AS (
    SELECT *, (lead(seen) OVER series - seen) // 7 AS weeks, lead(price) OVER series AS next_price
    FROM weekly
    WINDOW series AS (PARTITION BY country_code, product ORDER BY seen)
)
SELECT country_code, product, seen + 7 * step AS week, step = 0 AS observed, step AS weeks_since,
       price AS carried_price,
       price + if(step = 0, 0, (next_price - price) * step / weeks) AS interpolated_price
FROM (SELECT *, unnest(range(if(weeks <= 9, weeks, 1)))::INTEGER AS step FROM spans)
