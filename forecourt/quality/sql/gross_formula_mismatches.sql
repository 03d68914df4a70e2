SELECT bulletin_number, date, country_code, price_in_euros, product, gross AS published_gross,
       @taxed{net; excise; vat} AS expected_gross, gross - expected_gross AS difference
FROM archive_measures
WHERE 100 * abs(difference) > abs(expected_gross)
