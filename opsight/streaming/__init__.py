"""Structured Streaming jobs: order-line ingest and per-date reports kept current.

Every job reads files as a stream with a declared schema, records progress in
a checkpoint folder (so a restart resumes without loss or repeats) and writes
through ``foreachBatch`` to tables whose updates are idempotent per batch id.
"""
