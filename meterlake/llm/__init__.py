"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, each operator
returns one output row per input row, including duplicates. It overwrites columns that share a name
with an output column, preserves all other columns, treats null text as an empty string, and returns
an empty DataFrame for empty input.
"""
