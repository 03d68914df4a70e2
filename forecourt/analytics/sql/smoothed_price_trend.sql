WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY country_code, product ORDER BY date) AS step
    FROM recent_quotes
    WHERE taxes
),
smoothed AS (
    SELECT *, price::DOUBLE AS level FROM numbered WHERE step = 1
    UNION ALL
    SELECT later.*, later.price + (level - later.price) * pow(0.5, (later.date - smoothed.date) / 28)
    FROM smoothed
    JOIN numbered AS later ON later.country_code = smoothed.country_code AND later.product = smoothed.product
                          AND later.step = smoothed.step + 1
)
SELECT country_code, product, date, price, level FROM smoothed
