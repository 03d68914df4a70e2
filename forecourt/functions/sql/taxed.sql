-- The gross price of a net price, an excise duty and a VAT percentage.
round(round(($1 + $2) * (1 + round($3, 7) * 0.01), 9), 2)::DECIMAL(38, 9)
