SELECT *
FROM (VALUES
    ('euro_super', 'Euro-super 95', '1000L'),
    ('diesel', 'Automotive gas oil', '1000L'),
    ('heating_gasoil', 'Heating gas oil', '1000L'),
    ('fueloil_sulfur_lt_1', 'Fuel oil - Sulphur less than 1%', 't'),
    ('fueloil_sulfur_ht_1', 'Fuel oil - Sulphur higher than 1%', 't'),
    ('lpg', 'LPG - motor fuel', '1000L')
) AS catalogue (product, product_name, price_units)
