WITH readings AS (
    SELECT date, country_code, price_in_euros, product, max(exchange_rate) AS rate,
           max(net)::DOUBLE / if(price_in_euros, 1, rate::DOUBLE) AS as_flagged,
           max(net)::DOUBLE / if(price_in_euros, rate::DOUBLE, 1) AS otherwise
    FROM archive_measures
    WHERE date IS NOT NULL AND country_code IS NOT NULL
    GROUP BY date, country_code, price_in_euros, product
    HAVING rate > 0 AND max(net) > 0
),
flags AS (
    SELECT date, country_code, price_in_euros,
           price_in_euros NOT IN (lag(price_in_euros) OVER in_turn, lead(price_in_euros) OVER in_turn) AS alone
    FROM (SELECT DISTINCT date, country_code, price_in_euros FROM stage_archive_prices WHERE exchange_rate > 0)
    WHERE date IS NOT NULL
    WINDOW in_turn AS (PARTITION BY country_code ORDER BY date, price_in_euros)
),
compared AS (
    SELECT *, list_sort(list(as_flagged) OVER around) AS nearby, nearby[(len(nearby) + 1) // 2] AS usual
    FROM readings
    WINDOW around AS (PARTITION BY country_code, product ORDER BY date
                      RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 56 DAYS FOLLOWING)
)
SELECT date, country_code, price_in_euros, rate AS exchange_rate, count(*) AS prices,
       count(*) FILTER (abs(ln(as_flagged / usual)) > 0.4 AND abs(ln(otherwise / usual)) < 0.2) AS misfits
FROM compared JOIN flags USING (date, country_code, price_in_euros)
WHERE len(nearby) >= 3
GROUP BY ALL
HAVING 2 * misfits > prices OR 2 * count(*) FILTER (alone AND abs(ln(otherwise / usual)) < 0.2) > prices
