"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or vectors) and, at its end,
the named query that applies it to a folder of tables. Nothing else in the library imports
this package.
"""
