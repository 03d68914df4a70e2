"""Batch jobs for the update feed of new weekly prices, corrections and withdrawals."""
