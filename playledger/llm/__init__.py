"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. Operators that add columns pass all other input columns through,
regardless of their names. An output column replaces any input column with the same name.
"""
