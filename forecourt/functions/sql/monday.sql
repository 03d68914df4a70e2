-- The Monday on or before a date.
date_trunc('week', $1)::DATE
