"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package.

Row-level operators add columns to their input and return every input row, including duplicates.
An added column overwrites any input column with the same name.
"""
