"""Structured Streaming jobs over the delivery feed and text lines.

Each job reads its source as a file stream, keeps its progress and state in
a checkpoint folder, and publishes results to a table as micro-batches
complete.  Restarting a job with the same checkpoint resumes where it
stopped: no input row is lost or counted twice.
"""
