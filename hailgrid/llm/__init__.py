"""Corpus preprocessing for language-model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
preserve all input rows and columns and add their own output columns. An output column overwrites
an input column of the same name; no other names are reserved. *Words* are sequences of characters
other than ASCII whitespace.
"""
