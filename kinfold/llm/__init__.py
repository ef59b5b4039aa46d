"""Operators for preparing text corpora: extraction, filtering, deduplication, tokenization and packing."""
