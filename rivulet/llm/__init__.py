"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own general interface, and the named query that applies it to a corpus
folder (one Parquet table per name, as everywhere in this library).
"""
