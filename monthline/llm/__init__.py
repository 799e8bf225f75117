"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Operators that return documents preserve all
other columns, but overwrite any that share a name with a column they add. Empty input always
produces empty output. Nothing else in the library depends on this package.
"""
