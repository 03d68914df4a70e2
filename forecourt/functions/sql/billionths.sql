-- A number as an integer count of its ninth decimal.
replace(($1)::DECIMAL(38, 9)::VARCHAR, '.', '')::HUGEINT
