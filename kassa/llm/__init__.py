"""Preparing text corpora for language-model training: deduplication, filtering, scanning, encoding and packing."""
