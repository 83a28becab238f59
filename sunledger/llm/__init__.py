"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and pack.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` (string). Words are delimited by
ASCII whitespace. Nothing else in the library depends on this package.
"""
