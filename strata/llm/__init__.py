"""Preparing text corpora for training language models: filters, deduplication, counts, mixing."""
