"""Extract tables from spreadsheet cell grids."""
