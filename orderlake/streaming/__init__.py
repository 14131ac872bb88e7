"""Structured Streaming versions of the warehouse jobs.

Each job turns a streaming DataFrame into a ``DataStreamWriter``, which ``runner`` starts. No job
uses an event-time watermark, because late records must not be dropped. All sinks are idempotent,
so replaying a micro-batch after a crash creates no duplicates.
"""
