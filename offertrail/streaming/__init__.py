"""Structured Streaming jobs over the event log and the change feed.

No job sets a watermark, because late data must never be dropped. Results are therefore
independent of arrival order, micro-batch boundaries and restarts.
"""
