"""Operators that turn a text corpus into training data.

Each module holds one operator with a general interface and, at its end, the
job that applies it to the corpus tables `documents`, `pages` and `benchmark`
of a folder.
"""
