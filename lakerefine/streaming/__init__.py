"""Incremental runs with Structured Streaming: process new input, commit, stop."""
