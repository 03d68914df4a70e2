WITH raw_prices_2005_with_taxes AS (SELECT * FROM newest_edition_rows WHERE taxes),
raw_prices_2005_wo_taxes AS (SELECT * FROM newest_edition_rows WHERE NOT taxes)
SELECT * FROM (@afresh{long_prices})
