"""Preparation of language-model training data: filters, deduplication, mixing, encoding."""
