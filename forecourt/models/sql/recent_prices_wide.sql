SELECT *
FROM (SELECT date, country_code, exchange_rate, @product_columns{} AS "\0_with_taxes"
      FROM stage_recent_prices WHERE taxes)
JOIN (SELECT date, country_code, @product_columns{} AS "\0_wo_taxes"
      FROM stage_recent_prices WHERE NOT taxes) USING (date, country_code)
