"""Operators for preparing language-model training data.

Each module holds one operator over tables of documents, pages or vectors,
with a ``run_<name>(spark, root)`` function that applies it to the whole
table stored below ``root``.
"""
