"""Structured Streaming jobs that keep the landing area, raw tables and models current.

All jobs are micro-batch streams with a durable checkpoint in a shared
folder. Each batch is applied with ``foreachBatch`` through an idempotent
merge or a load folder named by the batch id, so a batch replayed after a
failure or restart has no further effect: every file or row counts once.
"""
