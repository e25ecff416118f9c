"""Structured Streaming jobs that keep a lake up to date as files arrive.

Each job starts its queries and returns them. Without an `every` trigger interval, they process the
available data and stop, and a later call resumes from their checkpoints in the lake. No job uses a
watermark, because late data must never be dropped.
"""
