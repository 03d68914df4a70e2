SELECT DISTINCT * FROM price_updates WHERE date IS NOT NULL AND country_code IS NOT NULL
