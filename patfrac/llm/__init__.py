"""Operators for preparing text corpora: cleaning, deduplication, tokenising and scoring of documents."""
