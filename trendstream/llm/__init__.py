"""Corpus preparation for language model training: filtering, mixing, tokenization and packing.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Other columns
are ignored or passed through, and are overwritten if they share a name with an output column.
Nothing else in the library imports this package.
"""
