"""Structured Streaming jobs.

Each job takes a stream and a directory for its tables and checkpoint, and resumes from that
directory on restart. With a trigger ``interval`` such as ``"1 minute"`` it keeps running; without
one it processes all available data and stops. By default, late data is never dropped. Jobs whose
state grows over time accept a ``max_lateness`` to bound it.
"""
