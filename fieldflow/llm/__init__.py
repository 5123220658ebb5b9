"""Training-data preparation over tables of documents, pages and vectors.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of
tables. Nothing outside this package depends on it.
"""
