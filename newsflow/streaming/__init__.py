"""Structured Streaming jobs: collection, scoring, running counts and dedup.

Every query keeps its offsets (and state, where it has any) in a
checkpoint folder, writes through exactly-once file sinks or replay-safe
batch writes, and is run with ``trigger(availableNow=True)`` for bounded
runs or a processing-time trigger for a live service.
"""
