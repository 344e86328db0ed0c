"""Preparing text for language-model training: duplicates, quality, extraction, mixing, packing, search."""
