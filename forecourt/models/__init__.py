"""The model graph, from raw text tables to the long price table."""
