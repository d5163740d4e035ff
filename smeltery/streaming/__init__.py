"""Structured Streaming versions of the batch jobs.

Loads can be resent or arrive months late, so no job sets a watermark or drops late data.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
