SELECT taxes, date, country_code, exchange_rate, @product_columns{}, NULL::BIGINT AS update_id
FROM recent_texts ANTI JOIN winning_updates USING (taxes, date, country_code)
UNION ALL BY NAME
SELECT taxes, date, country_code, exchange_rate, @product_columns{}, update_id
FROM winning_updates
WHERE NOT withdrawn
