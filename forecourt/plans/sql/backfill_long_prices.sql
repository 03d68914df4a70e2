SELECT * FROM long_prices WHERE date NOT BETWEEN '2004-07-01' AND '2005-06-30'
UNION ALL (
    WITH country_codes AS (SELECT * FROM merge_country_lookup)
    SELECT * FROM (@afresh{long_prices}) WHERE date BETWEEN '2004-07-01' AND '2005-06-30'
)
