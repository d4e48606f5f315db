"""rivulet: event-stream analytics on Spark.

Windowed counts, count triggers, per-key running state, window, interval and
as-of joins, routing, JSON message normalisation, and file, queue and
key-value connectors, written as DataFrame-to-DataFrame functions that run on
batch tables and, where the job is a stream, on Structured Streaming.
"""
