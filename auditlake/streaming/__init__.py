"""Structured Streaming jobs over tables delivered as files into a folder.

Every job keeps Spark's progress (source offsets and aggregation state) in its
checkpoint folder and writes each micro-batch idempotently, keyed by the batch id, so a
stop and restart neither loses nor repeats input.
"""
