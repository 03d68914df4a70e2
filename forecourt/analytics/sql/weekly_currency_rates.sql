WITH rates AS (
    SELECT currency_code, date, country_code, max(exchange_rate) AS quoted
    FROM stage_recent_prices JOIN country_codes USING (country_code)
    WHERE taxes AND date IS NOT NULL AND exchange_rate > 0 AND exchange_rate <> 1
    GROUP BY ALL
),
medians AS (SELECT currency_code, date, @lower_median{quoted} AS rate FROM rates GROUP BY ALL)
SELECT currency_code, date, count(*) AS countries, rate, min(quoted) AS min_rate, max(quoted) AS max_rate,
       count(*) FILTER (100 * abs(quoted - rate) > rate) AS dissenters
FROM rates JOIN medians USING (currency_code, date)
GROUP BY ALL
