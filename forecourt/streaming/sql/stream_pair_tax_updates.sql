SELECT *, CASE WHEN wo_update_id IS NULL THEN 'with_only'
               WHEN with_update_id IS NULL THEN 'wo_only'
               ELSE 'complete' END AS status
FROM (SELECT date, country_code, update_id AS with_update_id, exchange_rate,
             @product_columns{} AS "\0_with_taxes"
      FROM stream_latest_updates WHERE taxes)
FULL JOIN (SELECT date, country_code, update_id AS wo_update_id, @product_columns{} AS "\0_wo_taxes"
           FROM stream_latest_updates WHERE NOT taxes) USING (date, country_code)
