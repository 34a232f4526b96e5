"""Preparing text for language-model training: scoring, deduplication, mixing and packing."""
