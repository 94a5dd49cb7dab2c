"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame of documents with at least ``doc_id`` and ``text``. It reads only
the columns it names, so further columns may be there under any name.
"""
