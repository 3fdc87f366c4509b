"""Structured Streaming versions of the jobs, with checkpointed state and idempotent sinks."""
