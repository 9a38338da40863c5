"""Structured Streaming jobs: ingest the topic and snapshots, keep live state.

Every stream checkpoints its offsets and state, so a stopped or failed query
resumes where it left off.  Appends go through Spark's file sink, whose
metadata log makes each micro-batch land exactly once even when a batch is
re-run after a restart.  Stateful queries in update mode write their state
changes as a change log; the current state is the newest change per key.
"""

__all__ = []
