"""paystream: card-transaction stream processing on Spark.

Decode JSON transaction messages against a registry contract, keep a
replay-safe ledger, maintain running merchant totals as a keyed changelog,
and derive validation, windowed, enrichment, pattern-detection and KPI
reports, in batch and as Structured Streaming jobs.

Layout:
  functions/  column expressions (money, event time, contract types, time buckets)
  sources/    table, topic-dump, ledger and synthetic readers
  operators/  DataFrame -> DataFrame transformations (decode, quality, metrics, patterns)
  sinks/      idempotent writers (ledger, envelopes, stores)
  streaming/  Structured Streaming jobs and a drain/fan-out runner
  plans/      one job per report, bound to a folder of input tables
"""

__version__ = "0.1.0"
