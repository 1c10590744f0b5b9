"""Structured Streaming jobs: deliveries cleaned into Silver as they land, weekly counts kept
current, and triage decisions appended as scores are logged.

Each job reads a landing folder with the file source, one file per micro-batch, and writes
through a checkpointed sink, so a restart resumes after the last committed micro-batch and
no batch is applied twice.
"""
