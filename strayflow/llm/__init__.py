"""Operators that prepare a text corpus for training language models.

Document operators read the columns ``doc_id`` (a unique numeric ID) and ``text``. Other columns are ignored regardless
of name, and filters pass them through unchanged. Null text is treated as an empty string. Rows with a null ``doc_id``
cannot be referenced and are excluded. Nothing else in the library depends on this package.
"""
