"""Corpus preparation for language model training: filtering, tokenization and packing.

Unless documented otherwise, operators take a ``documents`` DataFrame with an integer ``doc_id`` and
a ``text`` column, ignore all other columns regardless of name, and return an empty DataFrame for
empty input.
"""
