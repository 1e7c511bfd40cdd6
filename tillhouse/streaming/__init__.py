"""Structured Streaming counterparts of the batch jobs.

Every stream resumes from its checkpoint directory and all writes are idempotent, so a micro-batch can safely
be replayed after a restart. Watermarks are not used because late data must never be dropped.
Per-change state is therefore kept in warehouse tables, where old entries cost only storage,
rather than in the executors' state stores.
"""
