"""Prepare text corpora for language-model training: extraction, scoring, deduplication, mixing and tokenization.

Operators read only their documented input columns, so extra columns never cause name collisions.
Nothing else in the library depends on this package.
"""
