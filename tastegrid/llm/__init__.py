"""Operators that prepare a text corpus for language-model training.

Each module is one operator on DataFrames; ``jobs`` applies them to the tables
of a data folder.  Nothing else in the library imports this package.
"""
