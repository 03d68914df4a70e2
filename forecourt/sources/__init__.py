"""Read source tables and landed files, and write results."""
