"""Operators that turn a corpus of documents into training data for language models.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Per-document operators
are column functions, which need no shuffle and do not affect other columns. Cross-document
operators take and return DataFrames. See the README in this directory for an overview.
"""
