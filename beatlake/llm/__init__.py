"""Operators for preparing text corpora: tokenization, filtering, deduplication and search."""
