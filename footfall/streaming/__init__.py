"""Structured Streaming jobs that incrementally update staged tables as files arrive in an inbox directory.

Source records can arrive months late, so no job uses a watermark: no data is dropped, and the final result is
independent of arrival order, micro-batch boundaries and restarts.
"""
