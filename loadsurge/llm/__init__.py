"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and,
beside it, the job that applies it to a folder of corpus tables (``documents``,
``pages``, ``labels``, ``embeddings``).  Nothing else in the library depends on
this subpackage.
"""
