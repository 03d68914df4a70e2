"""A Spark data source for binary spreadsheet files."""
