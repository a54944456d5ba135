"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and the query that applies it to the ``documents``
table of a folder.  Nothing else in the library imports this subpackage.
"""
