-- The number in a text, or null.
CASE WHEN regexp_full_match(replace($1, ',', ''), '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
     THEN try_cast(regexp_replace($1, '[\t-\r ,]', '', 'g') AS DECIMAL(38, 9)) END
