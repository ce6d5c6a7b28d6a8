"""Prepare text corpora for language model training: scoring, deduplication, mixing and packing.

Operators read ``doc_id`` and ``text``. Unless documented otherwise, null text is treated as empty,
empty input produces empty output, and extra columns have no effect regardless of their names.
"""
