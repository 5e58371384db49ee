"""Structured Streaming jobs and the state they keep (sinks, commits, marks).

Each streaming job reuses a batch operator inside ``foreachBatch`` or a streaming
aggregation, and writes through an idempotent sink, so that a micro-batch retried after
a failure leaves the same result.
"""
