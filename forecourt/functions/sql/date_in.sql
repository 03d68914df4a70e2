-- The day of a date text, or null.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND $1 >= '0001'
     THEN try_cast(left($1, 10) AS DATE) END
