"""Text corpus preparation for language-model training: extraction, filtering, deduplication and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. The rest of ``lakeway`` does not import
this package.
"""
