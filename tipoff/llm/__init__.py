"""Operators for preparing text corpora: filtering, scoring, deduplication, packing."""
