"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, ...) or an ``embeddings`` table, with a general interface and a thin
query that reads the table from a folder. Nothing outside this package uses it.
"""
