"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Corrections can arrive months late, so no job uses a watermark: the final tables depend only on the
input rows, not on arrival order, micro-batch boundaries or restarts.
"""
