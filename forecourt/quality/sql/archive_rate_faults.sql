WITH rates AS (
    SELECT date, country_code, exchange_rate, count(*) AS row_count
    FROM stage_archive_prices
    WHERE date IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
),
usable AS (SELECT date, country_code, max(exchange_rate) AS rate FROM rates WHERE exchange_rate > 0 GROUP BY ALL),
judged AS (
    SELECT rates.*, earlier.rate AS previous_rate, later.rate AS next_rate,
           if(abs(ln(earlier.rate::DOUBLE / later.rate::DOUBLE)) < 0.2, earlier.rate, NULL) AS suggested_rate,
           CASE WHEN exchange_rate IS NULL THEN 'missing'
                WHEN exchange_rate = 0 THEN 'zero'
                WHEN exchange_rate < 0 THEN 'negative'
                WHEN abs(ln(exchange_rate::DOUBLE / suggested_rate::DOUBLE)) > 0.4 THEN 'slipped' END AS fault
    FROM rates
    ASOF LEFT JOIN usable AS earlier ON earlier.country_code = rates.country_code AND earlier.date < rates.date
    ASOF LEFT JOIN usable AS later ON later.country_code = rates.country_code AND later.date > rates.date
)
SELECT * FROM judged WHERE fault IS NOT NULL
