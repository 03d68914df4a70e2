WITH rates AS (
    SELECT country_code, currency_code, date, max(euro_exch_rate) AS rate
    FROM long_prices
    WHERE euro_exch_rate > 0
    GROUP BY ALL
)
SELECT prices.date, country_code, product_name, taxes, currency_code, price,
       CASE WHEN euro_exch_rate > 0 THEN euro_exch_rate
            WHEN prices.date - rates.date <= 28 THEN rate END AS rate_used,
       if(rate_used IS NULL, NULL, rates.date) AS rate_date, price / rate_used AS national_price
FROM long_prices AS prices ASOF LEFT JOIN rates USING (country_code, currency_code, date)
WHERE country_code IS NOT NULL
