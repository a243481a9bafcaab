"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, every row is a separate document even if its id is null or duplicated, empty input
produces an empty result, and extra columns have no effect regardless of their names. Each task holds a few
megabytes of text at a time. Longer texts are never truncated: they are loaded in full, using memory proportional
to their size.

Nothing else in the library imports this package.
"""
