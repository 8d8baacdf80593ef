"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive weeks late and pages can overlap, but no data may be dropped, so the jobs use no
watermarks. Their results are independent of arrival order, micro-batch boundaries and restarts.
"""
