"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames of documents; ``jobs`` runs
them on a folder of tables.  Nothing else in the library imports this package.
"""
