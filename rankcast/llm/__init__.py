"""Jobs that turn crawled text into training data for language models.

The jobs resolve archived fetches, filter URLs and documents, deduplicate, tokenize and pack.
Nothing else in the library depends on this package.

A documents table has a unique integer ``doc_id`` and a ``text`` column. Operators read only these
two columns, so other columns cannot cause name collisions. Null text is treated as empty.
"""
