"""Structured Streaming forms of the incremental jobs.  Each query runs with
``trigger(availableNow=True)`` and a checkpoint, so a restart resumes exactly where the
last committed micro-batch ended."""
