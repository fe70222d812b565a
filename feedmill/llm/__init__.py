"""Prepare text corpora for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- null or duplicate IDs are allowed and never cause rows to be duplicated or dropped;
- empty input produces an empty result with the usual schema;
- operators that add columns overwrite existing columns of the same name and pass all others through.

Nothing else in the library depends on this package.
"""
