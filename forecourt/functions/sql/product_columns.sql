-- The six columns that are named by a product key.
COLUMNS('^(euro_super|diesel|heating_gasoil|fueloil_sulfur_lt_1|fueloil_sulfur_ht_1|lpg)$')
