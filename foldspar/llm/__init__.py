"""Operators that prepare a text corpus for training language models.

All take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column, and
follow these conventions:

- Null text is treated as empty, and texts are never truncated on read.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, including nulls, unless overwritten by an output of the same name.
- Each operator documents how it handles null IDs, duplicate rows and ties.

Nothing else in the library depends on this package.
"""
