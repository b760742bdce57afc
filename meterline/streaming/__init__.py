"""Structured Streaming jobs: continuous ingest, cleaning and Gold upkeep.

Every job runs from a checkpoint folder, so a stopped job restarts where
it left off; sinks are exactly-once (the file sink's commit log, or
batch-keyed writes replayed idempotently).
"""
