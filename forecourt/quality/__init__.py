"""Declarative data tests and reports on data quality issues masked by permissive transformations."""
