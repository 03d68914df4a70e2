WITH pauses AS (
    SELECT country_code, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY country_code ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT country_code, received_at FROM price_updates WHERE country_code IS NOT NULL)
),
measured AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM price_updates)))
              - epoch_us(silent_since) AS micros
    FROM pauses
)
SELECT country_code, silent_since, resumed_at, (micros // 86400000000)::INTEGER AS silent_days
FROM measured
WHERE micros > 240 * 3600000000
