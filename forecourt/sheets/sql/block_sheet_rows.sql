SELECT * FROM named_rows WHERE sheet LIKE '%per CTR'
