"""Structured Streaming jobs: ledger ingest, live owners, snapshots, log archive.

Each job takes a streaming DataFrame (any source: files landing in a folder,
a queue) and a state folder on shared storage. Progress lives in the
checkpoint; writes are idempotent per micro-batch, so a restart resumes after
the last committed batch without losing or repeating rows.
"""
