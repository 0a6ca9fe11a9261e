"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents, pages or vectors;
``queries`` applies them to stored tables.
"""
