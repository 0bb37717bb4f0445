"""Continuous loads built on Structured Streaming.

Each function starts and returns a query. Every micro-batch is committed as a step of its
checkpoint, so replaying it after a restart is idempotent. No watermark is set because source rows
can arrive weeks late and must not be dropped. Per-row state is therefore persisted in tables
rather than in the executors' state store.
"""
