"""Text corpus preparation for language model training: filter, deduplicate, redact, tokenize, pack and shard.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that add a column
overwrite any input column of the same name; those that return a new table ignore the columns they do not read.
Nothing else in the library depends on this package.
"""
