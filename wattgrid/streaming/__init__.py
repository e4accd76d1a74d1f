"""Structured Streaming jobs: continuous staging, upserts and maintained aggregates.

Every stream keeps its progress in a checkpoint folder and applies each
micro-batch idempotently (keyed by the batch id, or by an order that makes a
replayed batch a no-op), so a stop and restart at any point gives the same
final tables.
"""
