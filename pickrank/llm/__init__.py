"""Preparation of text corpora: duplicates, contamination, toxicity, mixing, sharding, archives, search."""
