SELECT 'raw_prices_1994' AS source_table, * FROM raw_prices_1994
UNION ALL BY NAME
SELECT 'raw_prices_2005_with_taxes' AS source_table, * FROM raw_prices_2005_with_taxes
UNION ALL BY NAME
SELECT 'raw_prices_2005_wo_taxes' AS source_table, * FROM raw_prices_2005_wo_taxes
