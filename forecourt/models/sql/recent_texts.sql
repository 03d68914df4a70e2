SELECT true AS taxes, date, country_code, exchange_rate, @product_columns{} FROM raw_prices_2005_with_taxes
UNION ALL BY NAME
SELECT false AS taxes, date, country_code, exchange_rate, @product_columns{} FROM raw_prices_2005_wo_taxes
