"""Structured Streaming jobs that keep tables up to date despite late, out-of-order and duplicate rows.

The jobs do not use watermarks because late ledger rows must never be dropped. All sinks are idempotent, so replaying
a micro-batch after a restart has no effect.
"""
