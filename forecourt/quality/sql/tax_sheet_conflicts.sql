WITH fields AS (UNPIVOT stage_recent_prices ON exchange_rate, @product_columns{} INTO NAME field VALUE value)
SELECT DISTINCT date, country_code, field, gross.value AS with_value, net.value AS wo_value
FROM fields AS gross JOIN fields AS net USING (date, country_code, field)
WHERE gross.taxes AND NOT net.taxes
  AND if(field = 'exchange_rate', gross.value <> net.value, gross.value < net.value)
