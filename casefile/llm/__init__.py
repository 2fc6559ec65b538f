"""Operators that prepare documents, pages and conversations as training data.

Each module holds one operator over DataFrames and the thin query that binds it
to the tables of a data folder. Nothing outside this package imports it.
"""
