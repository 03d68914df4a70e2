SELECT * FROM named_rows WHERE sheet LIKE '%UK'
