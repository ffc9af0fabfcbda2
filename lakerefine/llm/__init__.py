"""Operators for preparing text corpora: tokenizing, language, duplicates, secrets, packing."""
