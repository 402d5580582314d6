"""Readers for the bank tables and the raw landing feed."""
