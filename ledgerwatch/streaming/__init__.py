"""Structured Streaming jobs: the batch operators kept current as rows arrive."""
