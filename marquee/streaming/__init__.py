"""Structured Streaming jobs.

Sinks are folders of Parquet written per micro-batch (``epoch=<batch id>``); each job
emits the *current* value of every key its batch changed, and the live table is the row
of the latest epoch per key (:func:`latest_per_key`). A batch replayed after a failure
writes the same rows again, so the live table neither loses nor double-counts anything.
"""

from marquee.streaming.sinks import latest_per_key

__all__ = ["latest_per_key"]
