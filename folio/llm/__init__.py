"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator over a DataFrame; ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
