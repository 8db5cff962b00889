"""Structured Streaming jobs that incrementally update tables as actions arrive.

Actions can arrive weeks late and must not be dropped, so no job sets a watermark. Writes are
idempotent: each micro-batch is stored under its batch ID, so a retry after a failure overwrites
its own output. Combined with checkpointing, this provides exactly-once semantics.
"""
