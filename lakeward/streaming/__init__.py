"""Structured Streaming jobs: continuous landing, upserts and running metrics.

Every job reads a folder as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder and can be stopped and restarted
without losing or repeating rows.  ``run_until_idle`` processes what is
available and stops, which is how a scheduled incremental run uses them.
"""
