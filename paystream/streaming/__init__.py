"""Structured Streaming jobs: running totals, ledger ingest, validation,
windows, deduplication, enrichment and streaming pattern rules."""
