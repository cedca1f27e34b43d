"""Structured Streaming jobs.

Each job is a class that owns its output tables and whose ``start`` method accepts streaming DataFrames from any source.
The corresponding ``stream_*`` function replays a stored feed through the job and returns the final output.

No job sets a watermark: duplicates and corrections can arrive weeks late, and late data must not be dropped.
"""
