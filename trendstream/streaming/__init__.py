"""Structured Streaming jobs.

Each job takes a streaming DataFrame, its sinks and a ``progress`` directory for checkpoints, and
returns the running query. With an ``interval`` it runs until stopped; without one it processes the
available data and terminates. Restarting with the same directory neither loses nor duplicates rows.
"""
