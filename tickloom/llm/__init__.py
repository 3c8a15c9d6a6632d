"""Operators that turn a corpus of documents into training data for language models.

Every operator reads the ``doc_id`` and ``text`` columns and documents any others it requires. Extra input columns
never collide with its internal columns: reports drop them, and filters pass them through unchanged. No operator
assumes that ``doc_id`` is unique or non-null.
"""
