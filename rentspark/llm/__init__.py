"""Operators that turn a document corpus into training data for language models.

Each takes a DataFrame with `doc_id` (bigint) and `text`. Null text is treated as empty. Extra columns never affect
processing, regardless of their names; a column added by an operator overwrites any existing column of the same name.
Empty input produces empty output.
"""
