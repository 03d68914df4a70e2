-- A sheet cell, or null if it is missing.
nullif(@present{$1}, 'N.A')
