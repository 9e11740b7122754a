"""Readers for input tables, topic dumps, the ledger and synthetic data."""
