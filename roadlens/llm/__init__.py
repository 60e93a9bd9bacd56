"""Preparing text for language-model training: filters, deduplication, tokens and packing."""
