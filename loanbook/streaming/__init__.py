"""Structured Streaming jobs for the payment, statement and borrower feeds.

Every job reads a feed as a file stream, keeps exact running state in
Spark's checkpointed state store or in versioned tables, and writes through
`foreachBatch` sinks that are idempotent per batch id, so a stop and restart
from the checkpoint never counts a row twice.
"""
