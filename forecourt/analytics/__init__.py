"""Exact reports on the harmonised prices."""
