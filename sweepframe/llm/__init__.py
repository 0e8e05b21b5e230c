"""Operators that turn a raw text corpus into training data for a language model.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Any other columns,
regardless of name, are ignored by reporting operators and preserved by filtering operators.
"""
