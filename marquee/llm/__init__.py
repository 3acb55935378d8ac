"""Operators for preparing text corpora: filters, deduplication, mixing and tokenising."""
