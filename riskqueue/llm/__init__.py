"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames and are independent of input paths; `jobs` applies them to stored tables.
Nothing else in the library depends on this package.
"""
