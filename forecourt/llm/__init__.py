"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer `doc_id` column and a `text` column, and returns its rows
with result columns added. Input columns pass through unless overwritten by a result column of the same name.
Document order is defined by ascending `doc_id`, with nulls last.
"""
