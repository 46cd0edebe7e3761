"""Operators that turn a document collection into training data.

Every operator takes a DataFrame of documents (or vectors), reads only the
columns it is told to, and returns a new DataFrame keyed by the document id,
so extra columns of any name never clash with its own.
"""
