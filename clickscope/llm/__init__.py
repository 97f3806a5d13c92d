"""Preparation of language-model training data: deduplication, filtering, search, tokenising and packing."""
