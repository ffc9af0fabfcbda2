"""DataFrame operators: cleaning, deduplication, sequences, alerts and data tests."""
