"""Prepare text corpora for training language models.

Operators take DataFrames with ``doc_id`` (integer) and ``text`` columns. They select only the
columns they need, so extra columns never cause name collisions, and they treat null text as an
empty string. ``queries`` applies them to stored tables with production settings.

Nothing else in the library imports this package.
"""
