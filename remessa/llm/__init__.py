"""Operators that prepare text, pages and vectors for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` runs each of
them over its whole table. Nothing else in the library depends on this package.
"""
