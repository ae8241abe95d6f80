"""Tables maintained with Structured Streaming as snapshots arrive.

Snapshots can arrive months late and must still be processed, so no stream has a watermark. Every sink
is idempotent per micro-batch, which with checkpointing gives exactly-once results across restarts.
"""
