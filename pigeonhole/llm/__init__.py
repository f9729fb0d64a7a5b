"""Operators that turn a document corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve the rest. ``queries`` applies each operator
to a directory of tables.
"""
