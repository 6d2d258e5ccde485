"""Streaming jobs that update their results incrementally.

The source backdates rows by months, so no job sets a watermark or drops late data. Each job's
final result is independent of arrival order, batch size and restarts.
"""
