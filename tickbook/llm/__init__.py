"""Text corpus preparation for language model training: archives, filtering, deduplication, sharding and packing.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. They read only their documented
columns, so other columns can have any name. Nothing else in the library depends on this package.
"""
