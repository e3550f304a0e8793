"""Structured Streaming jobs that keep hourly reports exact despite late or duplicate events.

No watermark is set, since it would drop late events. Per-event state is kept in Spark's RocksDB
state store. Each micro-batch looks up only its own IDs and incrementally updates the totals for the
affected days, so its cost scales with the batch size rather than the stream's history.
"""
