"""Operators that prepare a text corpus for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``source``); ``jobs`` reads such a table from a folder and runs them. Texts are
read whole. Words are runs of characters other than ASCII white space.
"""
