"""Operators that prepare text corpora for language-model training, one module each.

Every module offers an operator over a DataFrame and a query that applies it to a folder of
Parquet tables (``documents``, ``pages``, ``embeddings``).
"""
