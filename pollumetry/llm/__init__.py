"""Preparing text corpora: filtering, deduplication, extraction, search, scoring and packing."""
