"""Serving: named SQL over lake tables, stored results, summaries and chart datasets."""
