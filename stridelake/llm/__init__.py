"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or embeddings) and
the function that applies it to a folder of tables.
"""
