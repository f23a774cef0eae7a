"""Structured Streaming versions of the ingestion jobs: they read feed files as they
land, keep their progress in a checkpoint and write through idempotent batch sinks,
so a restart (or a replayed batch) neither loses nor repeats rows."""
