"""Structured Streaming versions of the landing and reporting jobs.

Streams read landed trip files as they arrive (one folder per load), keep their
progress in a checkpoint folder, and survive restarts: stateful operators keep their
state in the checkpoint, and ``foreachBatch`` sinks write idempotently per batch id
(a replayed batch rewrites exactly what it wrote before).
"""
