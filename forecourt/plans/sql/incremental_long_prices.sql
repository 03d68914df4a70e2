WITH raw_prices_2005_with_taxes AS (SELECT * FROM upsert_price_updates WHERE taxes),
raw_prices_2005_wo_taxes AS (SELECT * FROM upsert_price_updates WHERE NOT taxes)
SELECT * FROM (@afresh{long_prices})
