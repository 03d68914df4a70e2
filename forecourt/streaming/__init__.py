"""Structured Streaming jobs for the update feed and workbook arrival notifications.

Spark's state store reduces the feed to the rows changed by each micro-batch, and only those are written.
Corrections can apply to any published week and late data must not be dropped, so there is no watermark.
State grows with the number of keys, and `forecourt.session` recommends the RocksDB state store.
"""
