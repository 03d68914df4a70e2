"""Load extract files, workbooks and lookup files into raw tables with strict validation."""
