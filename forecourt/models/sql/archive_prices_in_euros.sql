SELECT * RENAME (euro_rate AS exchange_rate) FROM converted_archive WHERE year(date) < 2005
