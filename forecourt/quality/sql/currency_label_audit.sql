SELECT country_code, year(date)::INTEGER AS year, prices.currency_code,
       if(euro_year <= year(date), 'EUR', listed.currency_code) AS expected_code, count(*) AS row_count,
       count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
FROM long_prices AS prices JOIN country_codes AS listed USING (country_code)
WHERE prices.currency_code <> expected_code
GROUP BY ALL
