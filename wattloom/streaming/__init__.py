"""Structured Streaming jobs that update tables as pages and readings arrive.

Restatements must be applied no matter how late they arrive, so these jobs never drop rows by event-time watermark.
Without a watermark, per-key state would grow unbounded in Spark's state store, so it is kept in a partitioned
table instead. Each micro-batch recomputes only the affected hours or days, reusing the batch model code.
"""
