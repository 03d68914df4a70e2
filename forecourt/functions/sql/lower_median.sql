-- The aggregate that gives the middle value, or the lower of the two.
list($1 ORDER BY $1)[(count($1) + 1) // 2]
