WITH raw_prices_1994 AS (SELECT * FROM load_archive_extract),
raw_prices_2005_with_taxes AS (SELECT * FROM newest_edition_rows WHERE taxes),
raw_prices_2005_wo_taxes AS (SELECT * FROM newest_edition_rows WHERE NOT taxes),
country_codes AS (SELECT * FROM merge_country_lookup)
SELECT * FROM (@afresh{long_prices})
