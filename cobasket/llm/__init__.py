"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or embeddings);
``queries`` applies them to a folder of tables. The rest of the library does
not depend on this package.
"""
