"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. :mod:`fitwright.llm.queries` applies each operator to a data
directory with production settings.
"""
