"""Operators for preparing text corpora at scale.

Each module holds one operator with a general interface over DataFrames, and the
query that applies it to a folder of tables. Text is handled as Arrow buffers, so
a batch of documents is a few numpy arrays and never a Python object per word.
"""
