"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; web pages have a ``page_id``, a ``url`` and ``html``.
Operators that return their input rows pass any other columns through, but result columns overwrite input columns
of the same name. Nothing else in the library depends on this package.
"""
