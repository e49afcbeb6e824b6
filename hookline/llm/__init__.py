"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents (columns ``doc_id`` and ``text``; any
others are ignored) and returns one row per input row. ``jobs`` holds the ready-made
jobs over a folder of tables.
"""
