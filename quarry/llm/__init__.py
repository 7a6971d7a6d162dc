"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source``) or web pages, and a query function ``(spark, base_dir)`` that
applies it to the stored tables. Operators read only the columns they name, so
further columns of any name are ignored; a null text counts as empty.
"""
