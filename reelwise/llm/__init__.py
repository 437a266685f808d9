"""Preparing text corpora for language-model training: quality, duplicates, leaks, mixing, shards."""
