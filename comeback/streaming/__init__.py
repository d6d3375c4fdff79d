"""Structured Streaming jobs that incrementally update tables.

Device clocks can be off by years and events arrive weeks late, so no job uses a watermark. Late
data is never dropped, and the tables always match the batch result over the rows ingested so far.

Each job returns its running query. Without an `interval`, it processes the available data and
stops; with one (such as "5 minutes"), it keeps running. A restart resumes from the checkpoint.
"""
