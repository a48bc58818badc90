"""Operators that prepare a corpus for training language models.

All operators follow the same conventions. A document table has ``doc_id`` and ``text`` columns.
Other columns are read only if an operator explicitly references them, so they may have any name.
Every row is treated as a document, even if its id is null or duplicated, and null text is treated
as an empty string. Empty input produces an empty result.

Nothing else in the library imports this package.
"""
