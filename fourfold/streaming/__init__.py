"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a `Store`, and returns a writer with no trigger set. Start it
to run indefinitely, or pass it to `run_available_now` to process the backlog and stop. No job sets a
watermark, because late data must never be dropped.
"""
