"""Operators for preparing text corpora: cleaning, near-duplicates, mixing and packing."""
